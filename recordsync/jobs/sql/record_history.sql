-- uses: account_sightings
WITH versions AS (
    SELECT * FROM account_sightings
    QUALIFY row_number() OVER (PARTITION BY id, modified_date ORDER BY page_id DESC, pos DESC) = 1
), changes AS (
    SELECT * FROM versions WINDOW timeline AS (PARTITION BY id ORDER BY modified_date)
    QUALIFY row_number() OVER timeline = 1
         OR name IS DISTINCT FROM lag(name) OVER timeline OR industry IS DISTINCT FROM lag(industry) OVER timeline
)
SELECT id, modified_date AS valid_from,
       lead(modified_date) OVER (PARTITION BY id ORDER BY modified_date) AS valid_to, name, industry
FROM changes
