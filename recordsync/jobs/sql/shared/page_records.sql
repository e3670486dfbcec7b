-- uses: judged_pages
SELECT page_id, object_name, CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS pos, unnest(records) AS record
FROM (SELECT page_id, object_name, json_extract(answer, '$.records[*]') AS records FROM judged_pages)
