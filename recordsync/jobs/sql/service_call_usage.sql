SELECT hour_start, count(page_id) AS pages_fetched, count(*) - count(page_id) AS batches_sent,
       CAST(sum(count(*)) OVER (ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING) AS BIGINT) AS period_calls
FROM (
    SELECT DISTINCT page_id, date_trunc('hour', fetched_at) AS hour_start FROM result_pages
    UNION ALL
    SELECT NULL, date_trunc('hour', sent_at) FROM bulk_results
)
GROUP BY hour_start
