-- uses: feed
SELECT row_id,
       CASE WHEN parent_key IS NULL THEN 'none' WHEN count(a.id) = 0 THEN 'unknown'
            WHEN count(a.id) = 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
       count(a.id) AS match_count, CASE WHEN count(a.id) = 1 THEN min(a.id) END AS parent_id
FROM feed LEFT JOIN accounts a ON a.external_key = parent_key
GROUP BY row_id, parent_key
