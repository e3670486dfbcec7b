SELECT *, count(*) OVER (PARTITION BY load_id, attempt, batch_no) AS responses FROM bulk_results
QUALIFY row_number() OVER (PARTITION BY load_id, attempt, batch_no ORDER BY response_id DESC) = 1
