-- uses: account_mirror
SELECT id, name, industry, modified_date, page_id FROM account_mirror
