WITH usable AS (SELECT CASE WHEN isfinite(probability) THEN probability END AS value FROM opportunities),
     cuts AS (
         SELECT i, low + (high - low) / 10 * i AS cut
         FROM (SELECT min(value) AS low, max(value) AS high FROM usable), range(1, 10) steps(i)
         WHERE low < high),
     placed AS (SELECT (SELECT count(*) FROM cuts WHERE cut <= value) AS range_id FROM usable)
SELECT CAST(n AS INTEGER) AS range_id,
       (SELECT cut FROM cuts WHERE i = n) AS range_start,
       (SELECT cut FROM cuts WHERE i = n + 1) AS range_end,
       (SELECT count(*) FROM placed WHERE range_id = n) AS row_count
FROM range(0, 100) numbers(n)
WHERE n <= (SELECT count(*) FROM cuts)
