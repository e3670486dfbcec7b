-- uses: described
WITH named AS (
    SELECT describe_id, entry.name AS field_name, entry.type AS field_type FROM described WHERE entry.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY describe_id, entry.name ORDER BY pos DESC) = 1
), pairs AS (
    SELECT describe_id, object_name, lag(describe_id) OVER (PARTITION BY object_name ORDER BY describe_id) AS previous
    FROM object_describes QUALIFY previous IS NOT NULL
), earlier AS (
    SELECT p.describe_id, object_name, field_name, field_type FROM pairs p JOIN named n ON n.describe_id = previous
), later AS (
    SELECT describe_id, object_name, field_name, field_type FROM pairs JOIN named USING (describe_id)
)
SELECT * FROM (
    SELECT describe_id, field_name, object_name,
           CASE WHEN earlier.field_name IS NULL THEN 'added' WHEN later.field_name IS NULL THEN 'removed'
                WHEN earlier.field_type IS DISTINCT FROM later.field_type THEN 'retyped' END AS change,
           earlier.field_type AS old_type, later.field_type AS new_type
    FROM earlier FULL JOIN later USING (describe_id, object_name, field_name)
) WHERE change IS NOT NULL
