-- uses: account_cuts
SELECT id, name, (SELECT CAST(count(*) AS INTEGER) FROM account_cuts WHERE cut <= created_date) AS range_id
FROM accounts
