-- The latest version of each billing line.
SELECT coalesce(utm_source, 'null') AS utm_source, coalesce(utm_medium, 'null') AS utm_medium,
       coalesce(utm_campaign, 'null') AS utm_campaign, spend_date, coalesce(cost_cents, 0) AS cost
FROM ad_costs
QUALIFY row_number() OVER (PARTITION BY cost_id ORDER BY reported_at DESC) = 1
