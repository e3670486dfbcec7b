-- uses: record_members, declared
SELECT m.object_name, field_name, entry IS NOT NULL AS declared, entry.type AS field_type,
       count(*) FILTER (kind <> 'NULL') AS value_count,
       count(*) FILTER (kind <> 'NULL' AND CASE
           WHEN entry.type IN ('int', 'double', 'currency', 'percent', 'decimal')
               THEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           WHEN entry.type = 'boolean' THEN kind <> 'BOOLEAN'
           WHEN entry.type = 'datetime' THEN @instant(text) IS NULL END) AS misfit_count
FROM record_members m LEFT JOIN declared d ON d.object_name = m.object_name AND entry.name = field_name
GROUP BY 1, 2, 3, 4
