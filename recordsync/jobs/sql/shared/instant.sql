CASE WHEN regexp_full_match($value,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'
        || '(Z|[+-]((0[0-9]|1[0-7]):?[0-5][0-9]|18:?00))')
     THEN TRY_CAST($value AS TIMESTAMPTZ) END
