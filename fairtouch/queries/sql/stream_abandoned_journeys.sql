SELECT event_id, user_id, ts_ms,
       row_number() OVER (PARTITION BY user_id, journey_no ORDER BY ts_ms, event_id) AS touches
FROM live_events
QUALIFY NOT is_contract
    AND (next_ms IS NULL OR next_ms > ts_ms + 604800000)
    AND epoch_ms(ts_ms + 604800000) < (SELECT max(received_at) FROM touch_events) - INTERVAL 72 HOUR
