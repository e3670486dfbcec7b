-- uses: page_records
SELECT page_id, pos, child_pos, account_id, id, stage, @cents(amount_text) AS amount, cut_off
FROM (
    SELECT *, child ->> 'Id' AS id, child ->> 'Stage' AS stage, child ->> 'Amount' AS amount_text
    FROM (
        SELECT page_id, pos, record ->> 'Id' AS account_id,
               coalesce(CAST(record -> '$.Opportunities.done' AS VARCHAR) = 'false', false) AS cut_off,
               CAST(generate_subscripts(json_extract(record, '$.Opportunities.records[*]'), 1) - 1 AS INTEGER)
                   AS child_pos,
               unnest(json_extract(record, '$.Opportunities.records[*]')) AS child
        FROM page_records WHERE object_name = 'Account'
    )
)
