-- uses: feed
WITH RECURSIVE new_keys AS (
    SELECT external_key, row_id, parent_key FROM feed ANTI JOIN accounts USING (external_key)
    WHERE external_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY external_key ORDER BY row_id DESC) = 1
), waves AS (
    SELECT external_key, 0 AS wave FROM new_keys
    WHERE parent_key IS NULL OR parent_key IN (SELECT external_key FROM accounts)
    UNION ALL
    SELECT child.external_key, wave + 1 FROM new_keys child JOIN waves ON child.parent_key = waves.external_key
)
SELECT external_key, row_id, wave FROM new_keys LEFT JOIN waves USING (external_key)
