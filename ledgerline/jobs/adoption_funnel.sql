WITH u AS (SELECT * FROM product_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
e AS (SELECT * FROM product_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
pc AS (SELECT * FROM product_companies QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
per_user AS (
  SELECT user_id, count(*) AS n, count(*) FILTER (WHERE occurred_at >= TIMESTAMP '2024-01-11 00:00:00') AS recent
  FROM e WHERE user_id IS NOT NULL GROUP BY user_id),
staged AS (
  SELECT u.id, u.account_id, coalesce(p.n, 0) > 0 AS activated, coalesce(p.recent, 0) > 0 AS engaged
  FROM u LEFT JOIN per_user p ON p.user_id = u.id WHERE u.signed_up_at IS NOT NULL),
seats AS (
  SELECT account_id, coalesce(seat_count, 0) AS seats FROM pc WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY id) = 1),
limited_accounts AS (
  SELECT s.account_id FROM staged s LEFT JOIN seats ON seats.account_id = s.account_id
  WHERE s.engaged AND s.account_id IS NOT NULL
  GROUP BY s.account_id HAVING count(*) > max(coalesce(seats.seats, 0))),
counts AS (
  SELECT count(*) AS signed_up,
         count(*) FILTER (WHERE activated) AS activated,
         count(*) FILTER (WHERE activated AND engaged) AS engaged,
         count(*) FILTER (WHERE activated AND engaged AND account_id IN (SELECT account_id FROM limited_accounts)) AS seat_limited
  FROM staged),
long AS (
  SELECT 1 AS stage_order, 'signed_up' AS stage, signed_up AS users, signed_up AS base FROM counts
  UNION ALL SELECT 2, 'activated', activated, signed_up FROM counts
  UNION ALL SELECT 3, 'engaged', engaged, signed_up FROM counts
  UNION ALL SELECT 4, 'seat_limited', seat_limited, signed_up FROM counts)
SELECT stage_order, stage, CAST(users AS BIGINT) AS users,
       CASE WHEN base > 0 THEN users / base END AS pct_of_signed_up,
       CASE WHEN lag(users) OVER (ORDER BY stage_order) > 0 THEN users / lag(users) OVER (ORDER BY stage_order) END AS pct_of_previous
FROM long
