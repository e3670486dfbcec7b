SELECT industry, CAST(year(close_date) AS INTEGER) AS close_year, count(*) AS opportunity_count,
       count(DISTINCT a.id) AS account_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM opportunities o JOIN accounts a ON a.id = o.account_id
WHERE close_date >= DATE '2024-01-01' AND stage <> 'Lost'
GROUP BY ALL
