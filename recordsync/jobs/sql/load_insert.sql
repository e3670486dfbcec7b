-- uses: feed
-- Generated ids and the run's time are left out.
SELECT *, CASE WHEN NOT success THEN 'duplicate id' END AS error_message
FROM (
    SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1) // 10000 AS batch_no,
           id IS NULL OR (id NOT IN (SELECT id FROM accounts) AND row_id = min(row_id) OVER (PARTITION BY id))
               AS success
    FROM feed
)
