WITH journeys AS (
    SELECT lookback_days,
           coalesce(list(DISTINCT channel) FILTER (lag_ms <= lookback_days * 86400000),
                    ['singleGoal']) AS members
    FROM (SELECT event_id AS contract_id, unnest([1, 7, 14, 30])::BIGINT AS lookback_days
          FROM known_events WHERE is_contract)
    LEFT JOIN contract_touches USING (contract_id)
    GROUP BY lookback_days, contract_id
)
SELECT lookback_days, channel, sum(share) AS credit
FROM (SELECT *, unnest(members) AS channel, 1 / len(members) AS share FROM journeys)
GROUP BY ALL
