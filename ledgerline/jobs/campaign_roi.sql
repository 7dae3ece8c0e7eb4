WITH cmp AS (SELECT * FROM campaigns QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
m AS (SELECT * FROM campaign_members QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
o AS (SELECT * FROM opportunities QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
ft AS (
  SELECT lead_id, campaign_id FROM m
  WHERE lead_id IS NOT NULL AND (last_touch_at < first_touch_at) = false
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY first_touch_at ASC NULLS LAST, id ASC) = 1),
won AS (
  SELECT lead_id, count(*) AS deals, sum(amount) AS revenue FROM o
  WHERE lower(trim(stage)) = 'closed_won' AND lead_id IS NOT NULL GROUP BY lead_id),
per_campaign AS (
  SELECT ft.campaign_id, count(*) AS leads, coalesce(sum(won.deals), 0) AS deals,
         coalesce(sum(won.revenue), 0) AS revenue
  FROM ft LEFT JOIN won ON won.lead_id = ft.lead_id
  WHERE ft.campaign_id IS NOT NULL GROUP BY ft.campaign_id),
per_channel AS (
  SELECT coalesce(lower(trim(cmp.channel)), 'unknown') AS channel, CAST(count(*) AS BIGINT) AS campaigns,
         CAST(sum(coalesce(cmp.spend_actual, 0)) AS DECIMAL(18, 2)) AS spend,
         CAST(coalesce(sum(pc.leads), 0) AS BIGINT) AS first_touch_leads,
         CAST(coalesce(sum(pc.deals), 0) AS BIGINT) AS won_opportunities,
         CAST(coalesce(sum(pc.revenue), 0) AS DECIMAL(18, 2)) AS won_revenue
  FROM cmp LEFT JOIN per_campaign pc ON pc.campaign_id = cmp.id
  GROUP BY 1)
SELECT *, CASE WHEN spend > 0 THEN (CAST(won_revenue AS DOUBLE) - CAST(spend AS DOUBLE)) / CAST(spend AS DOUBLE) END AS roi
FROM per_channel
