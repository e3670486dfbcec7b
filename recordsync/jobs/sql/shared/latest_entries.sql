-- uses: described
SELECT * FROM described WHERE describe_id IN (SELECT max(describe_id) FROM object_describes GROUP BY object_name)
