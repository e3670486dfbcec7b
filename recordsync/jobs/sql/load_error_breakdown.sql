-- uses: last_results
SELECT attempt, coalesce(regexp_replace(string_split(message, ':')[1], '[0-9]+', '#', 'g'), 'Unknown error') AS cause,
       count(*) AS error_count, count(DISTINCT load_id) AS load_count, min(message) AS example
FROM (
    SELECT load_id, attempt, unnest(if(len(result.errors) > 0, [e.message FOR e IN result.errors], [NULL])) AS message
    FROM last_results WHERE result.success IS NOT TRUE
)
GROUP BY 1, 2
