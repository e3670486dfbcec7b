-- uses: last_feed_rows
-- The id is left out, since it may be generated.
SELECT coalesce('id:' || a.id, 'id:' || f.id, 'row:' || row_id) AS record_key,
       if(row_id IS NULL, a.name, f.name) AS name, if(row_id IS NULL, a.industry, f.industry) AS industry,
       if(row_id IS NULL, a.annual_revenue, f.annual_revenue) AS annual_revenue, a.employees,
       CASE WHEN row_id IS NULL THEN 'kept' WHEN a.id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       row_id AS last_row_id
FROM accounts a FULL JOIN last_feed_rows f ON f.id = a.id
