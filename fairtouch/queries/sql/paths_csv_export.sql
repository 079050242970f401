WITH cut AS (
    SELECT *, count(*) FILTER (is_contract) OVER history - is_contract::INT AS journey_no
    FROM window_events
    WINDOW history AS (PARTITION BY user_id ORDER BY ts_ms, event_id)
)
SELECT coalesce(string_agg(channel, '=>' ORDER BY ts_ms, event_id) FILTER (NOT is_contract),
                'singleGoal') AS user_pathr,
       coalesce(string_agg(ts_ms, '=>' ORDER BY ts_ms) FILTER (NOT is_contract), '0') AS timeline
FROM cut
GROUP BY user_id, journey_no
HAVING bool_or(is_contract AND ts_ms >= 1704834000000)
   AND NOT bool_or(NOT is_contract AND contains(channel, '=>'))
