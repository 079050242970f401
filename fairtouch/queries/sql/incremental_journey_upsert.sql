SELECT arg_max(event_id, seq) AS event_id, user_id, count(*) - 1 AS touches,
       coalesce(string_agg(channel, '=>' ORDER BY seq) FILTER (is_touch), 'singleGoal') AS user_pathr,
       coalesce(string_agg(ts_ms, '=>' ORDER BY seq) FILTER (is_touch), '0') AS timeline
FROM journey_events WHERE converted GROUP BY user_id, journey_no
