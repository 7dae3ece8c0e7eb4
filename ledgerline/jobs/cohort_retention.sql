WITH a AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
s AS (SELECT * FROM subscriptions QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
cohorts AS (SELECT id AS account_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month FROM a WHERE created_at IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_accounts FROM cohorts GROUP BY cohort_month),
paying AS (
  SELECT * FROM s
  WHERE NOT coalesce(status = 'active' AND cancelled_at IS NOT NULL, false)
    AND account_id IS NOT NULL AND started_at IS NOT NULL AND started_at <= TIMESTAMP '2024-02-10'
    AND coalesce(lower(trim(status)), '') <> 'trialing'),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '1990-01-01', DATE '2024-03-01', INTERVAL 1 MONTH) t(m)),
active AS (
  SELECT DISTINCT p.account_id, months.month
  FROM paying p JOIN months
    ON months.month >= CAST(date_trunc('month', p.started_at) AS DATE)
   AND months.month <= DATE '2024-02-01'
  WHERE p.started_at < least(CAST(months.month + INTERVAL 1 MONTH AS TIMESTAMP), TIMESTAMP '2024-02-10')
    AND (p.cancelled_at IS NULL OR p.cancelled_at >= least(CAST(months.month + INTERVAL 1 MONTH AS TIMESTAMP), TIMESTAMP '2024-02-10'))),
retained AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since_signup,
         count(*) AS retained_accounts
  FROM active a JOIN cohorts c ON c.account_id = a.account_id
  WHERE a.month >= c.cohort_month GROUP BY 1, 2),
grid AS (
  SELECT s.cohort_month, s.cohort_accounts, CAST(k AS INTEGER) AS months_since_signup
  FROM sizes s, range(0, greatest(date_diff('month', s.cohort_month, DATE '2024-02-01'), 0) + 1) t(k))
SELECT g.cohort_month, g.months_since_signup, CAST(g.cohort_accounts AS BIGINT) AS cohort_accounts,
       CAST(coalesce(r.retained_accounts, 0) AS BIGINT) AS retained_accounts,
       coalesce(r.retained_accounts, 0) / g.cohort_accounts AS retention_rate
FROM grid g LEFT JOIN retained r ON r.cohort_month = g.cohort_month AND r.months_since_signup = g.months_since_signup
