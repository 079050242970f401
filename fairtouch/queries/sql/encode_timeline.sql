SELECT user_id, journey_no,
       coalesce(string_agg(ts_ms, '=>' ORDER BY seq) FILTER (is_touch), '0') AS timeline
FROM journey_events GROUP BY ALL
