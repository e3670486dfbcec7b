-- uses: contact_cuts
WITH placed AS (SELECT (SELECT count(*) FROM contact_cuts WHERE cut <= created_date) AS range_id FROM contacts)
SELECT CAST(n AS INTEGER) AS range_id,
       (SELECT cut FROM contact_cuts WHERE i = n) AS range_start,
       (SELECT cut FROM contact_cuts WHERE i = n + 1) AS range_end,
       (SELECT count(*) FROM placed WHERE range_id = n) AS row_count
FROM range(0, 100) numbers(n)
WHERE n <= (SELECT count(*) FROM contact_cuts)
