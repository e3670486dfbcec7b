-- uses: account_mirror
SELECT * FROM (
    SELECT id,
           CASE WHEN m.id IS NULL THEN 'missing' WHEN a.id IS NULL THEN 'deleted'
                WHEN a.modified_date > m.modified_date THEN 'stale'
                WHEN a.modified_date <> m.modified_date OR a.name IS DISTINCT FROM m.name
                  OR a.industry IS DISTINCT FROM m.industry THEN 'different' END AS status,
           m.modified_date AS mirror_modified, a.modified_date AS source_modified
    FROM account_mirror m FULL JOIN accounts a USING (id)
) WHERE status IS NOT NULL
