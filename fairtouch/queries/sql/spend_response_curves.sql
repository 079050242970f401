WITH earned AS (
    SELECT tags[1] AS utm_source, tags[2] AS utm_medium, tags[3] AS utm_campaign,
           epoch_ms(ts_ms)::DATE AS spend_date, sum(credit) AS credit
    FROM (SELECT *, string_split(channel, '_>>_') AS tags FROM timed_touches WHERE aligned)
    GROUP BY ALL
), spent AS (
    SELECT utm_source, utm_medium, utm_campaign, spend_date, sum(cost) AS cost
    FROM current_costs GROUP BY ALL
)
SELECT utm_source, utm_medium, utm_campaign, count(*) AS days,
       IF(abs(regr_slope(ln(credit), ln(cost))) < 1e-9, 0, regr_slope(ln(credit), ln(cost)))
           AS elasticity,
       geomean(cost) AS typical_cost_cents, geomean(credit) AS typical_credit
FROM earned JOIN spent USING (utm_source, utm_medium, utm_campaign, spend_date)
WHERE credit > 0 AND cost > 0
GROUP BY utm_source, utm_medium, utm_campaign
HAVING count(*) >= 3 AND count(DISTINCT cost) > 1
