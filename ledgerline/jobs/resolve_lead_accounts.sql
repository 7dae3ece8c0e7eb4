WITH l AS (SELECT * FROM leads QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
c AS (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
u AS (SELECT * FROM product_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
a AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
people AS (
  SELECT lower(trim(email)) AS em, account_id FROM c
  UNION ALL SELECT lower(trim(email)), account_id FROM u),
by_email AS (
  SELECT em, count(DISTINCT account_id) AS n, min(account_id) AS acc
  FROM people WHERE em IS NOT NULL AND account_id IS NOT NULL GROUP BY em),
by_domain AS (
  SELECT lower(trim(domain)) AS dom, count(DISTINCT id) AS n, min(id) AS acc
  FROM a WHERE domain IS NOT NULL
    AND lower(trim(domain)) NOT IN ('gmail.com', 'yahoo.com', 'hotmail.com', 'outlook.com')
  GROUP BY 1),
lead_keys AS (
  SELECT id, lower(trim(email)) AS email,
         CASE WHEN contains(lower(trim(email)), '@') THEN split_part(lower(trim(email)), '@', -1) END AS dom
  FROM l),
picked AS (
  SELECT k.id, k.email,
         CASE WHEN e.acc IS NOT NULL THEN e.n ELSE d.n END AS n,
         CASE WHEN e.acc IS NOT NULL THEN e.acc ELSE d.acc END AS acc,
         CASE WHEN e.acc IS NOT NULL THEN 'email' WHEN d.acc IS NOT NULL THEN 'domain' END AS match_method
  FROM lead_keys k LEFT JOIN by_email e ON e.em = k.email LEFT JOIN by_domain d ON d.dom = k.dom)
SELECT id AS lead_id, email, CASE WHEN n = 1 THEN acc END AS resolved_account_id,
       CASE WHEN n = 1 THEN 'matched' WHEN n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS match_status,
       match_method
FROM picked
