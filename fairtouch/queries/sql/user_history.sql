SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, event_id) AS seq,
       event_id, ts_ms
FROM distinct_events WHERE user_id IS NOT NULL
