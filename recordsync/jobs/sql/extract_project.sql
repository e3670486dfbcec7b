SELECT id, name, external_key FROM accounts
