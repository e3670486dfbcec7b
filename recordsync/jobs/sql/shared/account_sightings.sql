-- uses: page_records
SELECT * FROM (
    SELECT page_id, pos, record ->> 'Id' AS id, record ->> 'Name' AS name, record ->> 'Industry' AS industry,
           record ->> 'ModifiedDate' AS modified_text, @instant(modified_text) AS modified_date
    FROM page_records WHERE object_name = 'Account'
) WHERE id IS NOT NULL AND modified_date IS NOT NULL
