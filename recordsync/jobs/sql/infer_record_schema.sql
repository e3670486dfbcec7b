-- uses: record_members
SELECT object_name, field_name,
       CASE WHEN bool_and(kind = 'NULL') THEN 'string'
            WHEN bool_and(kind = 'NULL' OR (kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(text AS BIGINT) IS NOT NULL))
                THEN 'bigint'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
            WHEN bool_and(kind IN ('NULL', 'OBJECT')) THEN 'struct'
            WHEN bool_and(kind IN ('NULL', 'ARRAY')) THEN 'array'
            ELSE 'string' END AS inferred_type,
       count(*) AS present_count, count(*) FILTER (kind = 'NULL') AS null_count
FROM record_members
GROUP BY object_name, field_name
