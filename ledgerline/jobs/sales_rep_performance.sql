WITH o AS (SELECT * FROM opportunities QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
a AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
l AS (SELECT * FROM leads QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
deals AS (
  SELECT owner_id,
         count(*) FILTER (WHERE lower(trim(stage)) NOT IN ('closed_won', 'closed_lost')) AS open_deals,
         coalesce(sum(amount) FILTER (WHERE lower(trim(stage)) NOT IN ('closed_won', 'closed_lost')), 0) AS open_pipeline,
         count(*) FILTER (WHERE lower(trim(stage)) = 'closed_won') AS won_deals,
         coalesce(sum(amount) FILTER (WHERE lower(trim(stage)) = 'closed_won'), 0) AS won_amount,
         count(*) FILTER (WHERE lower(trim(stage)) = 'closed_lost') AS lost_deals,
         count(*) FILTER (WHERE created_at >= TIMESTAMP '2024-01-11 00:00:00') AS deals_created_recently
  FROM o WHERE owner_id IS NOT NULL GROUP BY owner_id),
acc AS (SELECT owner_id, count(*) AS accounts_owned FROM a WHERE owner_id IS NOT NULL GROUP BY owner_id),
lds AS (SELECT owner_id, count(*) AS leads_owned FROM l WHERE owner_id IS NOT NULL GROUP BY owner_id),
owners AS (SELECT owner_id FROM deals UNION SELECT owner_id FROM acc UNION SELECT owner_id FROM lds)
SELECT w.owner_id,
       CAST(coalesce(d.open_deals, 0) AS BIGINT) AS open_deals,
       CAST(coalesce(d.open_pipeline, 0) AS DECIMAL(18, 2)) AS open_pipeline,
       CAST(coalesce(d.won_deals, 0) AS BIGINT) AS won_deals,
       CAST(coalesce(d.won_amount, 0) AS DECIMAL(18, 2)) AS won_amount,
       CAST(coalesce(d.lost_deals, 0) AS BIGINT) AS lost_deals,
       CASE WHEN coalesce(d.won_deals, 0) + coalesce(d.lost_deals, 0) > 0
            THEN d.won_deals / (d.won_deals + d.lost_deals) END AS win_rate,
       CAST(coalesce(acc.accounts_owned, 0) AS BIGINT) AS accounts_owned,
       CAST(coalesce(lds.leads_owned, 0) AS BIGINT) AS leads_owned,
       CAST(coalesce(d.deals_created_recently, 0) AS BIGINT) AS deals_created_recently
FROM owners w
LEFT JOIN deals d ON d.owner_id = w.owner_id
LEFT JOIN acc ON acc.owner_id = w.owner_id
LEFT JOIN lds ON lds.owner_id = w.owner_id
