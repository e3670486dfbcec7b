-- uses: account_mirror
SELECT id, if(action = 'kept', old_name, new_name) AS name, if(action = 'kept', old_date, new_date) AS modified_date,
       action
FROM (
    SELECT id, m.name AS old_name, m.modified_date AS old_date, a.name AS new_name, a.modified_date AS new_date,
           CASE WHEN m.id IS NULL THEN 'inserted' WHEN a.modified_date > m.modified_date THEN 'updated'
                ELSE 'kept' END AS action
    FROM account_mirror m
    FULL JOIN (FROM accounts WHERE modified_date >= TIMESTAMPTZ '2025-12-01 00:00:00+00') a USING (id)
)
