-- uses: feed
SELECT row_id, external_key, if(owners = 1, owner_id, NULL) AS matched_id, error_message IS NULL AS success,
       CASE WHEN error_message IS NOT NULL THEN NULL
            WHEN owners = 0 AND row_id = min(row_id) OVER (PARTITION BY external_key) THEN 'inserted'
            ELSE 'updated' END AS action,
       error_message
FROM (
    SELECT row_id, f.external_key, count(a.id) AS owners, min(a.id) AS owner_id,
           CASE WHEN f.external_key IS NULL THEN 'missing external key'
                WHEN count(a.id) > 1 THEN 'shared external key' END AS error_message
    FROM feed f LEFT JOIN accounts a ON a.external_key = f.external_key
    GROUP BY row_id, f.external_key
)
