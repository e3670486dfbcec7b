SELECT response_id, pos, @message(result.errors) AS error_message,
       CAST(coalesce(len(result.errors), 0) AS INTEGER) AS error_count
FROM (
    SELECT response_id, CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS pos, unnest(results) AS result
    FROM bulk_results
) WHERE result.success IS NOT TRUE
