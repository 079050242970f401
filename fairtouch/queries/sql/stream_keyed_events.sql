SELECT event_id, user_id, ts_ms, channel_ad AS channel,
       coalesce(goal IN ('1', '2'), false) AS is_conversion
FROM live_events
