-- All columns but the new ids, whose form is the job's own choice.
WITH deleted AS (
    SELECT id AS old_account_id, name, industry, annual_revenue FROM accounts_before ANTI JOIN accounts USING (id)
)
SELECT object_name, id, action, old_account_id, name, industry, annual_revenue
FROM (
    SELECT 'Account' AS object_name, old_account_id AS id, 'restored' AS action, old_account_id FROM deleted
    UNION ALL SELECT 'Account', id, 'relinked', parent_id FROM accounts
    UNION ALL SELECT 'Contact', id, 'relinked', account_id FROM contacts
    UNION ALL SELECT 'Opportunity', id, 'relinked', account_id FROM opportunities
) JOIN deleted USING (old_account_id)
