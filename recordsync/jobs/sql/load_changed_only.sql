-- uses: last_feed_rows
SELECT * FROM (
    SELECT row_id, f.id, if(a.id IS NULL, 'insert', 'update') AS operation,
           CASE WHEN a.id IS NOT NULL THEN concat_ws(',',
               CASE WHEN f.name IS DISTINCT FROM a.name THEN 'name' END,
               CASE WHEN f.industry IS DISTINCT FROM a.industry THEN 'industry' END,
               CASE WHEN f.annual_revenue IS DISTINCT FROM a.annual_revenue THEN 'annual_revenue' END
           ) END AS changed_fields
    FROM last_feed_rows f LEFT JOIN accounts a ON a.id = f.id
) WHERE changed_fields IS DISTINCT FROM ''
