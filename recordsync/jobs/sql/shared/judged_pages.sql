SELECT *, CASE WHEN readable THEN body END AS answer
FROM (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN
        json_type(body, '$.records') = 'ARRAY'
        AND len([kind FOR kind IN json_type(body, '$.records[*]') IF kind <> 'OBJECT']) = 0 END, false) AS readable
    FROM (SELECT DISTINCT * FROM result_pages)
)
