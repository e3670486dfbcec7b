-- uses: first_attempt
-- The run's time is left out.
SELECT row_id, load_id, status FROM first_attempt
