SELECT describe_id, object_name, CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS pos, unnest(fields) AS entry
FROM object_describes
