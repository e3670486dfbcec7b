-- uses: first_attempt
-- The run's time is left out.
SELECT row_id, load_id, batch_no, status = 'accepted' AS success, status = 'in_doubt' AS in_doubt,
       record_id, error_message
FROM first_attempt
