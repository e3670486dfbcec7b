-- uses: valid_loads, last_responses, last_results
SELECT placed.*, r.response_id, coalesce(r.responses, 0) AS responses,
       CASE WHEN answered IS NULL THEN 'in_doubt' WHEN result.success THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN status = 'accepted' THEN result.id END AS record_id,
       CASE WHEN status = 'rejected' THEN @message(result.errors) END AS error_message,
       placed.operation = 'insert' OR (placed.operation = 'upsert' AND placed.id IS NULL) AS creates
FROM (
    SELECT *, CAST(seq // batch_size AS INTEGER) AS batch_no, CAST(seq % batch_size AS INTEGER) AS pos,
           count(*) OVER (PARTITION BY load_id, seq // batch_size) AS batch_rows
    FROM (
        SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY row_id) - 1 AS seq
        FROM load_rows JOIN valid_loads USING (load_id)
    )
) placed
LEFT JOIN last_responses r ON (r.load_id, r.attempt, r.batch_no) = (placed.load_id, 1, placed.batch_no)
LEFT JOIN last_results x ON x.attempt = 1 AND x.load_id = placed.load_id AND x.batch_no = placed.batch_no
    AND x.pos = placed.pos AND x.batch_rows = placed.batch_rows
