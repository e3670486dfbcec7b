WITH matching AS (SELECT * FROM opportunities WHERE stage = 'Won' OR close_date >= DATE '2025-01-01'),
     bounds AS (SELECT CAST(min(amount) AS DECIMAL(30, 2)) AS low, max(amount) AS high FROM matching)
SELECT id, stage, amount, close_date,
       (SELECT CAST(count(*) AS INTEGER) FROM bounds, range(1, 10) steps(i)
        WHERE low < high AND low * 10 + i * (high - low) <= CAST(amount AS DECIMAL(30, 2)) * 10) AS range_id
FROM matching
