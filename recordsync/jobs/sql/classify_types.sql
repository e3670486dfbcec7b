-- uses: described
SELECT describe_id, pos, entry.name AS field_name, entry.type AS field_type,
       CASE WHEN entry.type IN ('datetime', 'date', 'time') THEN 'datetime'
            WHEN entry.type IN ('int', 'double', 'currency', 'percent', 'decimal') THEN 'number'
            WHEN entry.type IN ('id', 'reference') THEN 'id'
            ELSE 'string' END AS type_class
FROM described
