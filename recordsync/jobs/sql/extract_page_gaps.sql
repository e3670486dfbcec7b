-- uses: judged_pages
WITH counted AS (
    SELECT query_id, CAST(page_no AS BIGINT) AS page_no, CAST(answer -> 'done' AS VARCHAR) = 'true' AS done
    FROM judged_pages WHERE readable AND page_no >= 0
    QUALIFY row_number() OVER (PARTITION BY query_id, page_no ORDER BY page_id DESC) = 1
)
SELECT query_id, lag(page_no, 1, -1) OVER (PARTITION BY query_id ORDER BY page_no) + 1 AS first_page,
       page_no - 1 AS last_page
FROM counted QUALIFY first_page <= last_page
UNION ALL
SELECT query_id, coalesce(max(page_no) + 1, 0), NULL
FROM (SELECT DISTINCT query_id FROM result_pages) LEFT JOIN counted USING (query_id)
GROUP BY query_id HAVING first(done ORDER BY page_no DESC) IS NOT TRUE
