-- uses: all_attempts
SELECT row_id, load_id, operation, batch_no, status, record_id, error_message FROM all_attempts WHERE attempt = 2
