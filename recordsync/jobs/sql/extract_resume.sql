-- uses: contact_cuts
SELECT id, last_name, email,
       (SELECT CAST(count(*) AS INTEGER) FROM contact_cuts WHERE cut <= created_date) AS range_id,
       1 AS run_no
FROM contacts
