-- uses: valid_loads
WITH RECURSIVE placed AS (
    SELECT load_id, id, CAST((row_number() OVER (PARTITION BY load_id ORDER BY row_id) - 1) // batch_size AS INTEGER) AS batch_no
    FROM load_rows JOIN valid_loads USING (load_id)
), links AS (
    SELECT DISTINCT load_id, batch_no, lag(batch_no) OVER (PARTITION BY load_id, id ORDER BY batch_no) AS predecessor
    FROM (SELECT DISTINCT * FROM placed WHERE id IS NOT NULL)
    QUALIFY predecessor IS NOT NULL
), chains AS (
    SELECT DISTINCT load_id, batch_no, 0 AS steps FROM placed
    UNION
    SELECT l.load_id, l.batch_no, steps + 1 FROM chains c JOIN links l ON l.load_id = c.load_id AND l.predecessor = c.batch_no
)
SELECT load_id, batch_no, batch_rows, coalesce(predecessors, 0) AS predecessor_count, wave
FROM (SELECT load_id, batch_no, count(*) AS batch_rows FROM placed GROUP BY ALL)
JOIN (SELECT load_id, batch_no, max(steps) AS wave FROM chains GROUP BY ALL) USING (load_id, batch_no)
LEFT JOIN (SELECT load_id, batch_no, count(*) AS predecessors FROM links GROUP BY ALL) USING (load_id, batch_no)
