SELECT count(*) AS row_count, min(created_date) AS min_created, max(created_date) AS max_created,
       min(close_date) AS min_close, max(close_date) AS max_close, min(amount) AS min_amount,
       max(amount) AS max_amount, min(name) AS min_name, max(name) AS max_name, min(id) AS min_id, max(id) AS max_id
FROM opportunities
