-- uses: first_attempt
SELECT row_id, load_id, error_message, id, account_id, last_name, email, birthdate
FROM first_attempt WHERE status = 'rejected'
