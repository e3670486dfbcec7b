-- uses: page_records
SELECT page_id, pos, record ->> 'Id' AS id, record ->> 'LastName' AS last_name, record ->> 'AccountId' AS account_id,
       coalesce(json_type(record, '$.Account') = 'OBJECT', false) AS has_account,
       record ->> '$.Account.Name' AS account_name, record ->> '$.Account.Industry' AS account_industry
FROM page_records WHERE object_name = 'Contact'
