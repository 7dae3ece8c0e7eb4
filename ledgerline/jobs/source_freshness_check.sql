SELECT table_name, latest_loaded_at, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error'
            WHEN age_hours > CASE WHEN table_name = 'accounts' THEN 6 WHEN table_name = 'leads' THEN 6 WHEN table_name = 'product_events' THEN 2 ELSE 24 END THEN 'warn' ELSE 'pass' END AS status
FROM (
SELECT 'accounts' AS table_name, max(_loaded_at) AS latest_loaded_at, epoch(TIMESTAMP '2024-02-10 00:00:00' - max(_loaded_at)) / 3600.0 AS age_hours FROM accounts
UNION ALL
SELECT 'contacts' AS table_name, max(_loaded_at) AS latest_loaded_at, epoch(TIMESTAMP '2024-02-10 00:00:00' - max(_loaded_at)) / 3600.0 AS age_hours FROM contacts
UNION ALL
SELECT 'leads' AS table_name, max(_loaded_at) AS latest_loaded_at, epoch(TIMESTAMP '2024-02-10 00:00:00' - max(_loaded_at)) / 3600.0 AS age_hours FROM leads
UNION ALL
SELECT 'campaigns' AS table_name, max(_loaded_at) AS latest_loaded_at, epoch(TIMESTAMP '2024-02-10 00:00:00' - max(_loaded_at)) / 3600.0 AS age_hours FROM campaigns
UNION ALL
SELECT 'campaign_members' AS table_name, max(_loaded_at) AS latest_loaded_at, epoch(TIMESTAMP '2024-02-10 00:00:00' - max(_loaded_at)) / 3600.0 AS age_hours FROM campaign_members
UNION ALL
SELECT 'opportunities' AS table_name, max(_loaded_at) AS latest_loaded_at, epoch(TIMESTAMP '2024-02-10 00:00:00' - max(_loaded_at)) / 3600.0 AS age_hours FROM opportunities
UNION ALL
SELECT 'subscriptions' AS table_name, max(_loaded_at) AS latest_loaded_at, epoch(TIMESTAMP '2024-02-10 00:00:00' - max(_loaded_at)) / 3600.0 AS age_hours FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, max(_loaded_at) AS latest_loaded_at, epoch(TIMESTAMP '2024-02-10 00:00:00' - max(_loaded_at)) / 3600.0 AS age_hours FROM invoices
UNION ALL
SELECT 'product_companies' AS table_name, max(_loaded_at) AS latest_loaded_at, epoch(TIMESTAMP '2024-02-10 00:00:00' - max(_loaded_at)) / 3600.0 AS age_hours FROM product_companies
UNION ALL
SELECT 'product_users' AS table_name, max(_loaded_at) AS latest_loaded_at, epoch(TIMESTAMP '2024-02-10 00:00:00' - max(_loaded_at)) / 3600.0 AS age_hours FROM product_users
UNION ALL
SELECT 'product_events' AS table_name, max(_loaded_at) AS latest_loaded_at, epoch(TIMESTAMP '2024-02-10 00:00:00' - max(_loaded_at)) / 3600.0 AS age_hours FROM product_events
UNION ALL
SELECT 'tickets' AS table_name, max(_loaded_at) AS latest_loaded_at, epoch(TIMESTAMP '2024-02-10 00:00:00' - max(_loaded_at)) / 3600.0 AS age_hours FROM tickets
) x
