WITH winners AS (
    SELECT *, received_at < TIMESTAMPTZ '2025-12-01 00:00:00Z' AS is_first
    FROM account_feed
    QUALIFY row_number() OVER (PARTITION BY id, is_first ORDER BY row_id DESC) = 1
), versions AS (
    SELECT a.id, {'name': a.name, 'industry': a.industry, 'annual_revenue': a.annual_revenue} AS original,
           if(f.id IS NULL, original, {'name': f.name, 'industry': f.industry, 'annual_revenue': f.annual_revenue}) AS loaded,
           if(s.id IS NULL, loaded, {'name': s.name, 'industry': s.industry, 'annual_revenue': s.annual_revenue}) AS present
    FROM accounts a
    LEFT JOIN winners f ON f.id = a.id AND f.is_first
    LEFT JOIN winners s ON s.id = a.id AND NOT s.is_first
)
SELECT id,
       if(present.name IS NOT DISTINCT FROM loaded.name, original.name, present.name) AS name,
       if(present.industry IS NOT DISTINCT FROM loaded.industry, original.industry, present.industry) AS industry,
       if(present.annual_revenue IS NOT DISTINCT FROM loaded.annual_revenue, original.annual_revenue, present.annual_revenue) AS annual_revenue,
       CAST(original.name IS DISTINCT FROM loaded.name AND present.name IS NOT DISTINCT FROM loaded.name AS INTEGER)
           + CAST(original.industry IS DISTINCT FROM loaded.industry AND present.industry IS NOT DISTINCT FROM loaded.industry AS INTEGER)
           + CAST(original.annual_revenue IS DISTINCT FROM loaded.annual_revenue AND present.annual_revenue IS NOT DISTINCT FROM loaded.annual_revenue AS INTEGER) AS restored_count,
       CAST(original.name IS DISTINCT FROM loaded.name AND present.name IS DISTINCT FROM loaded.name AS INTEGER)
           + CAST(original.industry IS DISTINCT FROM loaded.industry AND present.industry IS DISTINCT FROM loaded.industry AS INTEGER)
           + CAST(original.annual_revenue IS DISTINCT FROM loaded.annual_revenue AND present.annual_revenue IS DISTINCT FROM loaded.annual_revenue AS INTEGER) AS conflict_count
FROM versions
