WITH s AS (SELECT * FROM subscriptions QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
pc AS (SELECT * FROM product_companies QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
i AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
e AS (SELECT * FROM product_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
sm AS (SELECT id AS k, count(DISTINCT account_id) AS n, min(account_id) AS a FROM s WHERE account_id IS NOT NULL GROUP BY id),
cm AS (SELECT id AS k, count(DISTINCT account_id) AS n, min(account_id) AS a FROM pc WHERE account_id IS NOT NULL GROUP BY id)
SELECT 'invoices' AS source_table, i.id AS record_id,
       CASE WHEN sm.n = 1 THEN sm.a END AS resolved_account_id,
       CASE WHEN sm.n = 1 THEN 'matched' WHEN sm.n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS match_status
FROM i LEFT JOIN sm ON sm.k = i.subscription_id
UNION ALL
SELECT 'product_events', e.id, CASE WHEN cm.n = 1 THEN cm.a END,
       CASE WHEN cm.n = 1 THEN 'matched' WHEN cm.n > 1 THEN 'ambiguous' ELSE 'unmatched' END
FROM e LEFT JOIN cm ON cm.k = e.company_id
