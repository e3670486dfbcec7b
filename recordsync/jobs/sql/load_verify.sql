-- uses: first_attempt
SELECT record_id, row_id, if(c.id IS NULL, 'missing', 'different') AS problem
FROM (
    SELECT * FROM first_attempt WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY submitted_at DESC, row_id DESC) = 1
) r LEFT JOIN contacts c ON c.id = record_id
WHERE c.id IS NULL OR c.last_name IS DISTINCT FROM r.last_name OR c.email IS DISTINCT FROM r.email
   OR c.phone IS DISTINCT FROM r.phone
