WITH journeys AS (
    SELECT epoch_ms(end_ms)::DATE AS conversion_date,
           coalesce(list(DISTINCT channel) FILTER (NOT is_contract AND end_ms - ts_ms <= 604800000),
                    ['singleGoal']) AS members
    FROM (SELECT *, max(ts_ms) OVER (PARTITION BY user_id, journey_no) AS end_ms FROM live_events)
    GROUP BY user_id, journey_no, end_ms
    HAVING bool_or(is_contract)
)
SELECT channel, conversion_date, sum(share) AS credit
FROM (SELECT *, unnest(members) AS channel, 1 / len(members) AS share FROM journeys)
GROUP BY ALL
