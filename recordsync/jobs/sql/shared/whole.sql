CASE WHEN regexp_full_match($value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND TRY_CAST($value AS DECIMAL(38, 19)) % 1 = 0
     THEN TRY_CAST(TRY_CAST($value AS DECIMAL(38, 19)) AS BIGINT) END
