SELECT load_id, coalesce(operation, 'insert') AS operation, coalesce(batch_size, 10000) AS batch_size, submitted_at
FROM load_jobs
WHERE coalesce(operation, 'insert') IN ('insert', 'update', 'upsert') AND coalesce(batch_size, 1) > 0
