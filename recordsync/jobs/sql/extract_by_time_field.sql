WITH timed AS (
    SELECT id, call_time,
           CASE WHEN regexp_full_match(call_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z')
                THEN epoch_us(CAST('1970-01-01 ' || rtrim(call_time, 'Z') AS TIMESTAMP)) END AS micros
    FROM contacts
), cuts AS (
    SELECT (lo + i * (hi - lo) // 10) // 1000000 * 1000000 AS cut
    FROM (SELECT min(micros) AS lo, max(micros) AS hi FROM timed), range(1, 10) AS steps(i)
    WHERE lo < hi
)
SELECT id, call_time, CAST((SELECT count(*) FROM cuts WHERE cut <= micros) AS INTEGER) AS range_id FROM timed
