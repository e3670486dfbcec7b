-- uses: first_attempt
WITH RECURSIVE sent AS (
    SELECT row_id, load_id, operation, batch_size, 1 AS attempt, batch_no, status, record_id, error_message
    FROM first_attempt
    UNION ALL
    SELECT p.row_id, p.load_id, p.operation, p.batch_size, p.attempt, CAST(p.seq // p.batch_size AS INTEGER),
           CASE WHEN answered IS NULL THEN 'in_doubt' WHEN result.success THEN 'accepted' ELSE 'rejected' END,
           CASE WHEN result.success THEN result.id END,
           CASE WHEN answered AND result.success IS NOT TRUE THEN @message(result.errors) END
    FROM (
        SELECT *, count(*) OVER (PARTITION BY load_id, seq // batch_size) AS batch_rows
        FROM (
            SELECT row_id, load_id, operation, batch_size, attempt + 1 AS attempt,
                   row_number() OVER (PARTITION BY load_id ORDER BY row_id) - 1 AS seq
            FROM sent
            WHERE status = 'rejected'
              AND EXISTS (FROM bulk_results b WHERE b.load_id = sent.load_id AND b.attempt = sent.attempt + 1)
        )
    ) p
    LEFT JOIN last_results x ON x.load_id = p.load_id AND x.attempt = p.attempt
        AND x.batch_no = p.seq // p.batch_size AND x.pos = p.seq % p.batch_size AND x.batch_rows = p.batch_rows
)
SELECT * FROM sent
