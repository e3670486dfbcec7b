-- uses: first_attempt
SELECT row_id, load_id, batch_no, if(responses = 0, 'unanswered', 'unusable') AS reason,
       responses = 0 OR NOT creates AS resend
FROM first_attempt WHERE status = 'in_doubt'
