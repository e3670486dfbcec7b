WITH cuts AS (SELECT i, chr(CAST(ascii('A') + 2 * i AS INTEGER)) AS cut FROM range(1, 13) steps(i)),
     placed AS (SELECT (SELECT count(*) FROM cuts WHERE cut <= name) AS range_id FROM accounts)
SELECT CAST(n AS INTEGER) AS range_id,
       (SELECT cut FROM cuts WHERE i = n) AS range_start,
       (SELECT cut FROM cuts WHERE i = n + 1) AS range_end,
       (SELECT count(*) FROM placed WHERE range_id = n) AS row_count
FROM range(0, 100) numbers(n)
WHERE n <= (SELECT count(*) FROM cuts)
