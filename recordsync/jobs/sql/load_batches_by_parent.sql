-- uses: valid_loads
WITH queued AS (
    SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY first_row, row_id) - 1 AS seq
    FROM (
        SELECT row_id, load_id, account_id, batch_size, min(row_id) OVER (PARTITION BY load_id, account_id) AS first_row
        FROM load_rows JOIN valid_loads USING (load_id)
    )
)
SELECT row_id, load_id, account_id, CAST(seq // batch_size AS INTEGER) AS batch_no,
       CAST(seq % batch_size AS INTEGER) AS pos,
       CAST(count(*) OVER (PARTITION BY load_id, seq // batch_size) AS INTEGER) AS batch_rows,
       account_id IS NOT NULL
           AND min(seq // batch_size) OVER family < max(seq // batch_size) OVER family AS contended
FROM queued
WINDOW family AS (PARTITION BY load_id, account_id)
