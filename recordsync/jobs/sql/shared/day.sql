CASE WHEN regexp_full_match($value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST($value AS DATE) END
