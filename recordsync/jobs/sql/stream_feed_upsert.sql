-- uses: feed
SELECT id, if(row_id IS NULL, a.name, f.name) AS name, if(row_id IS NULL, a.industry, f.industry) AS industry,
       if(row_id IS NULL, a.annual_revenue, f.annual_revenue) AS annual_revenue, row_id AS last_row_id, change_time
FROM accounts a FULL JOIN (
    SELECT *, coalesce(@instant(changed_at), received_at) AS change_time FROM feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_time DESC, row_id DESC) = 1
) f USING (id)
