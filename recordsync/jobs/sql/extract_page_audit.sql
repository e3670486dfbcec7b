-- uses: judged_pages
WITH counted AS (
    SELECT query_id, page_no, json_array_length(answer, '$.records') AS records,
           CAST(answer -> 'totalSize' AS VARCHAR) AS total_text, CAST(answer -> 'done' AS VARCHAR) = 'true' AS done
    FROM judged_pages WHERE readable
    QUALIFY row_number() OVER (PARTITION BY query_id, page_no ORDER BY page_id DESC) = 1
)
SELECT query_id, page_count, record_count, total_size, missing_pages,
       coalesce(missing_pages = 0 AND ended AND record_count = total_size, false) AS complete
FROM (
    SELECT query_id, count(page_no) AS page_count, CAST(coalesce(sum(records), 0) AS BIGINT) AS record_count,
           max(@whole(total_text)) AS total_size, bool_or(done) AS ended,
           greatest(last_page + 1, 0) - count(*) FILTER (page_no >= 0) AS missing_pages
    FROM (SELECT query_id, max(page_no) AS last_page FROM judged_pages GROUP BY ALL) LEFT JOIN counted USING (query_id)
    GROUP BY query_id, last_page
)
