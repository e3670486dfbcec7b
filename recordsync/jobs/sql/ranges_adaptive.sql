WITH RECURSIVE
    seconds AS (SELECT CAST(floor(epoch_us(created_date) / 1000000) AS BIGINT) AS second FROM opportunities),
    halves AS (
        SELECT min(second) AS low, max(second) + 1 AS high, 0 AS depth, count(*) AS row_count
        FROM seconds HAVING count(*) > 0
        UNION ALL
        SELECT low, high, depth, (SELECT count(*) FROM seconds WHERE second >= low AND second < high)
        FROM (
            SELECT unnest([low, (low + high) // 2]) AS low, unnest([(low + high) // 2, high]) AS high,
                   depth + 1 AS depth
            FROM halves WHERE high - low > 1 AND row_count * 50 > (SELECT count(*) FROM seconds)
        )
    )
SELECT to_timestamp(low) AS range_start, to_timestamp(high) AS range_end, depth, row_count
FROM halves WHERE NOT (high - low > 1 AND row_count * 50 > (SELECT count(*) FROM seconds))
