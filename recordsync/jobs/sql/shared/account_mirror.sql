-- uses: account_sightings
SELECT * FROM account_sightings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC, page_id DESC, pos DESC) = 1
