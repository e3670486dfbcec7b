-- uses: page_records
SELECT page_id, pos, id, stage, @cents(amount_text) AS amount, @day(close_text) AS close_date
FROM (
    SELECT page_id, pos, record ->> 'Id' AS id, record ->> 'Stage' AS stage,
           record ->> 'Amount' AS amount_text, record ->> 'CloseDate' AS close_text
    FROM page_records WHERE object_name = 'Opportunity'
)
