SELECT object_name, CAST(year(make_timestamp(epoch_us(created_date))) AS INTEGER) AS created_year,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id, max(modified_date) AS last_modified
FROM (
    SELECT 'Account' AS object_name, id, created_date, modified_date FROM accounts
    UNION ALL SELECT 'Contact', id, created_date, modified_date FROM contacts
    UNION ALL SELECT 'Opportunity', id, created_date, modified_date FROM opportunities
)
GROUP BY ALL
