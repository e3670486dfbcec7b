SELECT *, count(*) OVER (PARTITION BY missing_id) AS shared_by
FROM (
    SELECT 'Account' AS object_name, id, parent_id AS missing_id FROM accounts
    UNION ALL SELECT 'Contact', id, account_id FROM contacts
    UNION ALL SELECT 'Opportunity', id, account_id FROM opportunities
) WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT id FROM accounts)
