-- uses: feed
SELECT *, count(*) OVER (PARTITION BY id) AS rows_of_id FROM feed
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
