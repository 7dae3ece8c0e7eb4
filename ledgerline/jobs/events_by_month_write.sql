SELECT id, user_id, company_id, lower(trim(event_name)) AS event_name, properties, occurred_at,
       occurred_at IS NULL AS is_date_null, properties IS NULL AS is_properties_null,
       CAST(date_trunc('month', occurred_at) AS DATE) AS event_month
FROM product_events
