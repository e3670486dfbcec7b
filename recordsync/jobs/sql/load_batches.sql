-- uses: feed
SELECT row_id, seq, seq // 10000 AS batch_no, CAST(seq % 10000 AS INTEGER) AS pos,
       CAST(count(*) OVER (PARTITION BY seq // 10000) AS INTEGER) AS batch_rows
FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS seq FROM feed)
