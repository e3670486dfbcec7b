SELECT row_id, count(c.id) AS match_count,
       CASE count(c.id) WHEN 0 THEN 'insert' WHEN 1 THEN 'update' ELSE 'review' END AS action,
       CASE WHEN count(c.id) = 1 THEN min(c.id) END AS contact_id
FROM load_rows r JOIN load_jobs USING (load_id)
LEFT JOIN contacts c ON @normal(c.email) = @normal(r.email) AND c.created_date < submitted_at
WHERE r.id IS NULL
GROUP BY row_id
