-- uses: last_feed_rows
WITH versions AS (
    SELECT id, [b.name, b.industry, CAST(b.annual_revenue AS VARCHAR)] AS base,
           [a.name, a.industry, CAST(a.annual_revenue AS VARCHAR)] AS service,
           if(f.id IS NULL, base, [f.name, f.industry, CAST(f.annual_revenue AS VARCHAR)]) AS upstream
    FROM (SELECT id FROM accounts UNION SELECT id FROM account_feed WHERE id IS NOT NULL)
    LEFT JOIN accounts a USING (id)
    LEFT JOIN accounts_before b USING (id)
    LEFT JOIN last_feed_rows f USING (id)
    WHERE a.id IS NOT NULL OR b.id IS NULL
), judged AS (
    SELECT *, [CASE WHEN service[i] IS NOT DISTINCT FROM upstream[i] THEN 'same'
                    WHEN service[i] IS NOT DISTINCT FROM base[i] THEN 'push'
                    WHEN upstream[i] IS NOT DISTINCT FROM base[i] THEN 'pull'
                    ELSE 'conflict' END FOR i IN [1, 2, 3]] AS verdicts
    FROM versions
)
SELECT id, if(verdicts[1] = 'push', upstream[1], service[1]) AS name,
       if(verdicts[2] = 'push', upstream[2], service[2]) AS industry,
       CAST(if(verdicts[3] = 'push', upstream[3], service[3]) AS DECIMAL(18, 2)) AS annual_revenue,
       CAST(len([v FOR v IN verdicts IF v = 'push']) AS INTEGER) AS pushed_count,
       CAST(len([v FOR v IN verdicts IF v = 'pull']) AS INTEGER) AS pulled_count,
       CAST(len([v FOR v IN verdicts IF v = 'conflict']) AS INTEGER) AS conflict_count
FROM judged
