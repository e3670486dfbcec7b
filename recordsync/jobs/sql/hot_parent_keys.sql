SELECT account_id, count(*) AS row_estimate FROM load_rows WHERE account_id IS NOT NULL
GROUP BY account_id HAVING count(*) * 1000 >= (SELECT count(account_id) FROM load_rows)
