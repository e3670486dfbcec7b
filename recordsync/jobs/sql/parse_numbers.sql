-- uses: feed
SELECT row_id, employees,
       CASE WHEN @is_number(employees) AND isfinite(TRY_CAST(employees AS DOUBLE))
            THEN TRY_CAST(employees AS DOUBLE) END AS as_double,
       @whole(employees) AS as_long
FROM feed
