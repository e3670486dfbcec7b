-- uses: first_attempt
SELECT row_id, response_id, status, record_id FROM first_attempt WHERE response_id IS NOT NULL
