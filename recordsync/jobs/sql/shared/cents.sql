CASE WHEN regexp_full_match($value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     THEN TRY_CAST($value AS DECIMAL(18, 2)) END
