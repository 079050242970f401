SELECT user_id, journey_no, converted, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       count(*) FILTER (is_touch) AS touches,
       count(DISTINCT channel) FILTER (is_touch) AS distinct_channels,
       coalesce(arg_min(channel, seq) FILTER (is_touch), 'singleGoal') AS first_channel,
       coalesce(arg_max(channel, seq) FILTER (is_touch), 'singleGoal') AS last_channel
FROM journey_events
GROUP BY ALL
