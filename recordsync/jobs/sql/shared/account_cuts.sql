SELECT CAST(i AS INTEGER) AS i, to_timestamp(CAST((low * 10 + i * (high - low)) // 10000000 AS BIGINT)) AS cut
FROM (SELECT CAST(epoch_us(min(created_date)) AS HUGEINT) AS low, epoch_us(max(created_date)) AS high FROM accounts),
     range(1, 10) steps(i)
WHERE low < high
