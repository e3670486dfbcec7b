SELECT id, email, phone, created_date FROM contacts
WHERE (email IS NULL OR phone IS NULL)
  AND created_date >= TIMESTAMPTZ '2021-03-14 02:20:00+00' AND created_date < TIMESTAMPTZ '2024-01-01 00:00:00+00'
