SELECT 'contacts' AS table_name, 'account_id' AS column_name, id, account_id AS missing_key FROM contacts WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
UNION ALL
SELECT 'opportunities' AS table_name, 'account_id' AS column_name, id, account_id AS missing_key FROM opportunities WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
UNION ALL
SELECT 'subscriptions' AS table_name, 'account_id' AS column_name, id, account_id AS missing_key FROM subscriptions WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
UNION ALL
SELECT 'product_companies' AS table_name, 'account_id' AS column_name, id, account_id AS missing_key FROM product_companies WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
UNION ALL
SELECT 'tickets' AS table_name, 'account_id' AS column_name, id, account_id AS missing_key FROM tickets WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
