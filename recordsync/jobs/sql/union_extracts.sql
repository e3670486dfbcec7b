SELECT id, stage, amount FROM opportunities WHERE stage = 'Won'
UNION ALL BY NAME
SELECT close_date, amount, id FROM opportunities WHERE amount >= 100000
UNION ALL BY NAME
SELECT amount, stage, id FROM opportunities WHERE close_date IS NULL
