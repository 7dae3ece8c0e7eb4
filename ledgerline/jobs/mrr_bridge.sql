WITH s AS (SELECT * FROM subscriptions QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
c AS (SELECT * FROM s WHERE NOT coalesce(status = 'active' AND cancelled_at IS NOT NULL, false) AND account_id IS NOT NULL),
flags AS (
  SELECT account_id, coalesce(mrr, 0) AS m,
         started_at <= TIMESTAMP '2024-01-01' AND (cancelled_at IS NULL OR cancelled_at > TIMESTAMP '2024-01-01') AS at_p,
         started_at <= TIMESTAMP '2024-02-10' AND (cancelled_at IS NULL OR cancelled_at > TIMESTAMP '2024-02-10') AS at_c
  FROM c),
agg AS (
  SELECT account_id,
         CAST(sum(CASE WHEN at_p THEN m ELSE 0 END) AS DECIMAL(18, 2)) AS prior_mrr,
         CAST(sum(CASE WHEN at_c THEN m ELSE 0 END) AS DECIMAL(18, 2)) AS current_mrr,
         bool_or(coalesce(at_p, false)) AS ran_p, bool_or(coalesce(at_c, false)) AS ran_c
  FROM flags WHERE coalesce(at_p, false) OR coalesce(at_c, false) GROUP BY account_id)
SELECT account_id, prior_mrr, current_mrr, CAST(current_mrr - prior_mrr AS DECIMAL(18, 2)) AS mrr_change,
       CASE WHEN NOT ran_p THEN 'new' WHEN NOT ran_c THEN 'churned'
            WHEN current_mrr > prior_mrr THEN 'expansion' WHEN current_mrr < prior_mrr THEN 'contraction'
            ELSE 'none' END AS movement
FROM agg
