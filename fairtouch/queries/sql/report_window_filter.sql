SELECT event_id, user_id, ts_ms
FROM touch_events WHERE ts_ms >= 1704229200000 AND ts_ms < 1706130000000
