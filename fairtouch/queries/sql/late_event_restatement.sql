WITH cut AS (
    SELECT *, count(*) FILTER (is_contract) OVER history - is_contract::INT AS journey_no
    FROM (SELECT *, unnest([false, true]) AS is_final FROM known_events)
    WHERE ts_ms < 1706130000000 AND (is_final OR received_at < epoch_ms(1706130000000))
    WINDOW history AS (PARTITION BY is_final, user_id ORDER BY ts_ms, event_id)
), journeys AS (
    SELECT is_final,
           coalesce(list(DISTINCT channel) FILTER (NOT is_contract), ['singleGoal']) AS members
    FROM cut GROUP BY is_final, user_id, journey_no HAVING bool_or(is_contract)
)
SELECT channel, sum(IF(is_final, 0, share)) AS reported_credit,
       sum(IF(is_final, share, 0)) AS final_credit
FROM (SELECT is_final, unnest(members) AS channel, 1 / len(members) AS share FROM journeys)
GROUP BY ALL
