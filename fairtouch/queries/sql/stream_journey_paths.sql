SELECT max(event_id) FILTER (is_contract) AS event_id, user_id, count(*) - 1 AS touches,
       coalesce(string_agg(channel, '=>' ORDER BY ts_ms, event_id) FILTER (NOT is_contract),
                'singleGoal') AS user_pathr,
       coalesce(string_agg(ts_ms, '=>' ORDER BY ts_ms) FILTER (NOT is_contract), '0') AS timeline
FROM live_events
GROUP BY user_id, journey_no
HAVING bool_or(is_contract)
