-- uses: first_attempt
SELECT load_id,
       CASE WHEN operation NOT IN ('insert', 'update', 'upsert') THEN 'unsupported operation'
            WHEN batch_size < 1 THEN 'bad batch size' END AS refused,
       (SELECT count(*) FROM load_rows r WHERE r.load_id = j.load_id) AS total_records,
       if(refused IS NULL, coalesce(accepted, 0), NULL) AS successful_records,
       if(refused IS NULL, coalesce(failed, 0), NULL) AS failed_records,
       if(refused IS NULL, coalesce(in_doubt, 0), NULL) AS in_doubt_records
FROM load_jobs j LEFT JOIN (
    SELECT load_id, count(*) FILTER (status = 'accepted') AS accepted, count(*) FILTER (status <> 'accepted') AS failed,
           count(*) FILTER (status = 'in_doubt') AS in_doubt
    FROM first_attempt GROUP BY load_id
) USING (load_id)
