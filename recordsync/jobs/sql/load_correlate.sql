-- uses: first_attempt
SELECT row_id, load_id, batch_no, pos, status, record_id FROM first_attempt
