SELECT pos, column_name, column_type,
       (SELECT count(*) FROM opportunities
        WHERE created_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
          AND created_date > TIMESTAMPTZ '2025-01-01 00:00:00+00') AS row_count
FROM (VALUES (0, 'id', 'string'), (1, 'amount', 'decimal(18,2)'), (2, 'probability', 'double'),
             (3, 'close_date', 'date'), (4, 'created_date', 'timestamp')) layout(pos, column_name, column_type)
