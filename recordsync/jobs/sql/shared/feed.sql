SELECT DISTINCT * FROM account_feed
