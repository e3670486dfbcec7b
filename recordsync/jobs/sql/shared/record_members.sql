-- uses: page_records
SELECT object_name, field_name, json_type(record -> field_name) AS kind, record ->> field_name AS text
FROM (SELECT object_name, record, unnest(json_keys(record)) AS field_name FROM page_records)
WHERE field_name <> 'attributes'
