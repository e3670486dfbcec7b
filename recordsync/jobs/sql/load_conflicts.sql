-- uses: last_feed_rows
SELECT * FROM (
    SELECT row_id, id, coalesce(@instant(changed_at), received_at) AS change_time, modified_date,
           concat_ws(',',
               CASE WHEN f.name IS DISTINCT FROM a.name THEN 'name' END,
               CASE WHEN f.industry IS DISTINCT FROM a.industry THEN 'industry' END,
               CASE WHEN f.annual_revenue IS DISTINCT FROM a.annual_revenue THEN 'annual_revenue' END
           ) AS changed_fields
    FROM last_feed_rows f JOIN accounts a USING (id)
) WHERE change_time < modified_date AND changed_fields <> ''
