SELECT account_id, count(*) AS won_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS won_amount,
       a.id IS NOT NULL AS success, CASE WHEN a.id IS NULL THEN 'id not found' END AS error_message
FROM opportunities LEFT JOIN accounts a ON a.id = account_id
WHERE stage = 'Won' AND account_id IS NOT NULL
GROUP BY account_id, a.id
