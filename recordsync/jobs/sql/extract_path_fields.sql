SELECT c.id, c.last_name, a.name AS account_name, a.annual_revenue AS account_annual_revenue,
       a.created_date AS account_created_date, p.name AS account_parent_name
FROM contacts c
LEFT JOIN accounts a ON a.id = c.account_id
LEFT JOIN accounts p ON p.id = a.parent_id
