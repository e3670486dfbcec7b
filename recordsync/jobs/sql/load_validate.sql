-- uses: declared
SELECT row_id, field_name, problem, load_id
FROM (
    SELECT row_id, load_id,
           unnest(['Id', 'AccountId', 'FirstName', 'LastName', 'Email', 'Phone', 'Birthdate', 'Description'])
               AS field_name,
           unnest([id, account_id, first_name, last_name, email, phone, birthdate, description]) AS text
    FROM load_rows
)
JOIN declared ON object_name = 'Contact' AND entry.name = field_name,
     (VALUES ('required'), ('too long'), ('bad date')) problems(problem)
WHERE CASE problem WHEN 'required' THEN entry.required AND coalesce(text, '') = ''
                   WHEN 'too long' THEN length(text) > entry.length
                   ELSE entry.type = 'date' AND text IS NOT NULL AND @day(text) IS NULL END
