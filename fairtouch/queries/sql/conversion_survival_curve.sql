WITH cut AS (
    SELECT *, count(*) FILTER (is_contract) OVER history - is_contract::INT AS journey_no
    FROM distinct_events
    WHERE user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts_ms, event_id)
), journeys AS (
    SELECT first(coalesce(utm_medium, 'null') ORDER BY ts_ms, event_id) AS medium,
           bool_or(is_contract) AS converted,
           (IF(converted, max(ts_ms), (SELECT max(ts_ms) FROM touch_events)) - min(ts_ms))
               // 86400000 AS age_days
    FROM cut GROUP BY user_id, journey_no
), ages AS (
    SELECT medium, age_days, at_risk, count(*) AS conversions
    FROM (SELECT *, count(*) OVER (PARTITION BY medium ORDER BY age_days DESC) AS at_risk
          FROM journeys)
    WHERE converted
    GROUP BY ALL
)
SELECT *, product(1 - conversions / at_risk) OVER (PARTITION BY medium ORDER BY age_days)
              AS still_open
FROM ages
