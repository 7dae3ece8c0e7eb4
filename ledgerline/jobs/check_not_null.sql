SELECT 'accounts' AS table_name, 'id' AS column_name, id FROM accounts WHERE id IS NULL
UNION ALL SELECT 'accounts', 'name', id FROM accounts WHERE name IS NULL
UNION ALL SELECT 'contacts', 'id', id FROM contacts WHERE id IS NULL
UNION ALL SELECT 'leads', 'id', id FROM leads WHERE id IS NULL
UNION ALL SELECT 'leads', 'created_at', id FROM leads WHERE created_at IS NULL
UNION ALL SELECT 'campaigns', 'id', id FROM campaigns WHERE id IS NULL
UNION ALL SELECT 'campaigns', 'name', id FROM campaigns WHERE name IS NULL
UNION ALL SELECT 'campaign_members', 'id', id FROM campaign_members WHERE id IS NULL
UNION ALL SELECT 'campaign_members', 'lead_id', id FROM campaign_members WHERE lead_id IS NULL
UNION ALL SELECT 'campaign_members', 'campaign_id', id FROM campaign_members WHERE campaign_id IS NULL
UNION ALL SELECT 'opportunities', 'id', id FROM opportunities WHERE id IS NULL
UNION ALL SELECT 'opportunities', 'account_id', id FROM opportunities WHERE account_id IS NULL
UNION ALL SELECT 'opportunities', 'stage', id FROM opportunities WHERE stage IS NULL
UNION ALL SELECT 'subscriptions', 'id', id FROM subscriptions WHERE id IS NULL
UNION ALL SELECT 'subscriptions', 'account_id', id FROM subscriptions WHERE account_id IS NULL
UNION ALL SELECT 'subscriptions', 'status', id FROM subscriptions WHERE status IS NULL
UNION ALL SELECT 'invoices', 'id', id FROM invoices WHERE id IS NULL
UNION ALL SELECT 'invoices', 'subscription_id', id FROM invoices WHERE subscription_id IS NULL
UNION ALL SELECT 'invoices', 'account_id', id FROM invoices WHERE account_id IS NULL
UNION ALL SELECT 'product_companies', 'id', id FROM product_companies WHERE id IS NULL
UNION ALL SELECT 'product_companies', 'account_id', id FROM product_companies WHERE account_id IS NULL
UNION ALL SELECT 'product_users', 'id', id FROM product_users WHERE id IS NULL
UNION ALL SELECT 'product_users', 'account_id', id FROM product_users WHERE account_id IS NULL
UNION ALL SELECT 'tickets', 'id', id FROM tickets WHERE id IS NULL
UNION ALL SELECT 'tickets', 'account_id', id FROM tickets WHERE account_id IS NULL
