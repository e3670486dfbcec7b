-- uses: last_feed_rows
SELECT a.id, if(row_id IS NULL, a.name, f.name) AS name, if(row_id IS NULL, a.industry, f.industry) AS industry,
       if(row_id IS NULL, a.annual_revenue, f.annual_revenue) AS annual_revenue, a.employees,
       row_id AS last_row_id, coalesce(rows_of_id, 0) AS rows_applied
FROM accounts a LEFT JOIN last_feed_rows f ON f.id = a.id
