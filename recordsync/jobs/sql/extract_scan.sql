SELECT id, account_id, last_name, email, birthdate, call_time, created_date
FROM contacts WHERE birthdate < DATE '1980-01-01' OR email IS NULL
