WITH shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY contract_id) AS share
    FROM (SELECT DISTINCT contract_id, coalesce(utm_source, 'null') AS utm_source,
                 coalesce(utm_medium, 'null') AS utm_medium,
                 coalesce(utm_campaign, 'null') AS utm_campaign
          FROM contract_touches)
    JOIN (SELECT event_id AS contract_id, revenue_cents FROM known_events) USING (contract_id)
), earned AS (
    SELECT utm_source, utm_medium, utm_campaign, sum(share) AS conversions,
           sum(share * revenue_cents) AS revenue
    FROM shares GROUP BY ALL
), spent AS (
    SELECT utm_source, utm_medium, utm_campaign, sum(cost)::BIGINT AS cost
    FROM current_costs GROUP BY ALL
)
SELECT utm_source, utm_medium, utm_campaign, coalesce(conversions, 0) AS credit,
       coalesce(revenue, 0) AS revenue_cents, coalesce(cost, 0) AS cost_cents,
       cost_cents / conversions AS cost_per_conversion,
       IF(cost > 0, revenue_cents / cost, NULL) AS return_on_spend
FROM earned FULL JOIN spent USING (utm_source, utm_medium, utm_campaign)
