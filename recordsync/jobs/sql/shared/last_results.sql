-- uses: last_responses
SELECT load_id, attempt, batch_no, len(results) AS batch_rows,
       generate_subscripts(results, 1) - 1 AS pos, unnest(results) AS result, true AS answered
FROM last_responses
