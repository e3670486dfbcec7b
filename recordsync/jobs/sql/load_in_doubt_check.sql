-- uses: first_attempt
SELECT row_id, load_id, count(c.id) AS match_count, min(c.id) AS contact_id
FROM (FROM first_attempt WHERE status = 'in_doubt' AND creates) r
LEFT JOIN contacts c ON c.last_name IS NOT DISTINCT FROM r.last_name AND c.email IS NOT DISTINCT FROM r.email
    AND c.account_id IS NOT DISTINCT FROM r.account_id AND c.created_date >= submitted_at
GROUP BY row_id, load_id
