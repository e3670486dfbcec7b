-- The new ids are left out.
SELECT c.id AS old_id, c.account_id IS NULL OR a.id IS NOT NULL AS success, a.name AS account_name
FROM contacts c LEFT JOIN accounts a ON a.id = c.account_id
