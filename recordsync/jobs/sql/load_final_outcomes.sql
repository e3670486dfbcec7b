-- uses: all_attempts
SELECT row_id, load_id, attempt AS attempts, status, record_id, error_message FROM all_attempts
QUALIFY attempt = max(attempt) OVER (PARTITION BY row_id)
