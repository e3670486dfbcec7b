WITH RECURSIVE below AS (
    SELECT id, id AS top_id, 0 AS depth FROM accounts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM accounts)
    UNION ALL
    SELECT child.id, top_id, depth + 1 FROM accounts child JOIN below ON child.parent_id = below.id
)
SELECT id, top_id, depth FROM accounts LEFT JOIN below USING (id)
