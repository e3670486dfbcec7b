SELECT * FROM accounts WHERE is_active AND employees >= 100
