WITH ranked AS (
    SELECT id, created_date, row_number() OVER (ORDER BY created_date) - 1 AS seq, (count(*) OVER () + 99) // 100 AS share
    FROM opportunities
), cuts AS (
    SELECT DISTINCT created_date AS cut FROM ranked
    WHERE seq % share = 0 AND created_date > (SELECT min(created_date) FROM opportunities)
), divided AS (
    SELECT id, cut, (row_number() OVER (PARTITION BY cut ORDER BY id) - 1)
               * (count(*) OVER (PARTITION BY cut) // share) // count(*) OVER (PARTITION BY cut) AS piece
    FROM ranked ASOF LEFT JOIN cuts ON created_date >= cut
), ranges AS (
    SELECT cut AS range_start, if(piece > 0, min(id), NULL) AS id_start, count(id) AS row_count
    FROM (FROM divided UNION ALL SELECT NULL, NULL, 0)
    GROUP BY cut, piece
)
SELECT CAST(row_number() OVER (ORDER BY range_start NULLS FIRST, id_start NULLS FIRST) - 1 AS INTEGER) AS range_id,
       range_start, (SELECT min(cut) FROM cuts WHERE coalesce(cut > range_start, true)) AS range_end,
       id_start, lead(id_start) OVER (PARTITION BY range_start ORDER BY id_start NULLS FIRST) AS id_end, row_count
FROM ranges
