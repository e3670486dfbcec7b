-- uses: first_attempt
SELECT load_id, batch_no, count(*) AS batch_rows, count(*) FILTER (status = 'accepted') AS succeeded,
       count(*) FILTER (status = 'rejected') AS rejected, count(*) FILTER (status = 'in_doubt') AS in_doubt,
       max(responses) AS responses
FROM first_attempt
GROUP BY load_id, batch_no
