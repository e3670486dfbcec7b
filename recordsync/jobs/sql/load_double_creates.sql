SELECT DISTINCT * FROM (
    SELECT load_id, attempt, batch_no, pos, result.id AS extra_id,
           first_value(result.id) OVER (PARTITION BY load_id, attempt, batch_no, pos ORDER BY response_id DESC)
               AS kept_id
    FROM (
        SELECT response_id, load_id, attempt, batch_no,
               CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS pos, unnest(results) AS result
        FROM bulk_results
    ) WHERE result.success AND result.id IS NOT NULL
) WHERE extra_id <> kept_id
