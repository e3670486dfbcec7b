SELECT id, name FROM accounts WHERE name >= 'G' AND name < 'N'
