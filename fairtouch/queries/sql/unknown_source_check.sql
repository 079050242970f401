SELECT event_id, user_id, ts_ms, src FROM distinct_events WHERE NOT (is_ad OR is_web)
