SELECT user_id, journey_no, count(*) AS events, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms
FROM journey_events WHERE converted GROUP BY ALL
