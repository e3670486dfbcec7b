-- uses: first_attempt
SELECT row_id, load_id, record_id, id AS sent_id, last_name, email FROM first_attempt WHERE status = 'accepted'
