SELECT 'accounts' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'contacts' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM contacts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'leads' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM leads WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'campaigns' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM campaigns WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'campaign_members' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM campaign_members WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'opportunities' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM opportunities WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'subscriptions' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM subscriptions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'invoices' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM invoices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'product_companies' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM product_companies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'product_users' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM product_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'product_events' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM product_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'tickets' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM tickets WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
