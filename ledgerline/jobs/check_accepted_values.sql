SELECT 'opportunities' AS table_name, 'stage' AS column_name, v AS value, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT lower(trim(stage)) AS v FROM opportunities) WHERE v IS NOT NULL AND v NOT IN ('prospecting', 'qualification', 'proposal', 'closed_won', 'closed_lost') GROUP BY v
UNION ALL
SELECT 'leads' AS table_name, 'status' AS column_name, v AS value, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT lower(trim(status)) AS v FROM leads) WHERE v IS NOT NULL AND v NOT IN ('new', 'mql', 'sql', 'disqualified') GROUP BY v
UNION ALL
SELECT 'campaigns' AS table_name, 'type' AS column_name, v AS value, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT lower(trim(type)) AS v FROM campaigns) WHERE v IS NOT NULL AND v NOT IN ('paid_social', 'paid_search', 'event', 'outbound', 'seo', 'email') GROUP BY v
UNION ALL
SELECT 'campaigns' AS table_name, 'status' AS column_name, v AS value, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT lower(trim(status)) AS v FROM campaigns) WHERE v IS NOT NULL AND v NOT IN ('draft', 'active', 'paused', 'completed') GROUP BY v
UNION ALL
SELECT 'subscriptions' AS table_name, 'status' AS column_name, v AS value, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT lower(trim(status)) AS v FROM subscriptions) WHERE v IS NOT NULL AND v NOT IN ('active', 'trialing', 'past_due', 'cancelled', 'unpaid', 'paused') GROUP BY v
UNION ALL
SELECT 'invoices' AS table_name, 'status' AS column_name, v AS value, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT lower(trim(status)) AS v FROM invoices) WHERE v IS NOT NULL AND v NOT IN ('draft', 'open', 'paid', 'void', 'uncollectible') GROUP BY v
UNION ALL
SELECT 'product_companies' AS table_name, 'plan' AS column_name, v AS value, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT lower(trim(plan)) AS v FROM product_companies) WHERE v IS NOT NULL AND v NOT IN ('free', 'starter', 'growth', 'enterprise') GROUP BY v
UNION ALL
SELECT 'product_users' AS table_name, 'status' AS column_name, v AS value, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT lower(trim(status)) AS v FROM product_users) WHERE v IS NOT NULL AND v NOT IN ('active', 'inactive', 'churned') GROUP BY v
UNION ALL
SELECT 'tickets' AS table_name, 'status' AS column_name, v AS value, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT lower(trim(status)) AS v FROM tickets) WHERE v IS NOT NULL AND v NOT IN ('open', 'pending', 'solved', 'closed') GROUP BY v
UNION ALL
SELECT 'tickets' AS table_name, 'priority' AS column_name, v AS value, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT lower(trim(priority)) AS v FROM tickets) WHERE v IS NOT NULL AND v NOT IN ('low', 'normal', 'high', 'urgent') GROUP BY v
