SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(0 AS BIGINT) AS rows_rejected FROM accounts
UNION ALL SELECT 'contacts', count(*), 0 FROM contacts
UNION ALL SELECT 'leads', count(*), 0 FROM leads
UNION ALL SELECT 'campaigns', count(*), 0 FROM campaigns
UNION ALL SELECT 'campaign_members', count(*), 0 FROM campaign_members
UNION ALL SELECT 'opportunities', count(*), 0 FROM opportunities
UNION ALL SELECT 'subscriptions', count(*), 0 FROM subscriptions
UNION ALL SELECT 'invoices', count(*), 0 FROM invoices
UNION ALL SELECT 'product_companies', count(*), 0 FROM product_companies
UNION ALL SELECT 'product_users', count(*), 0 FROM product_users
UNION ALL SELECT 'product_events', count(*), 0 FROM product_events
UNION ALL SELECT 'tickets', count(*), 0 FROM tickets
