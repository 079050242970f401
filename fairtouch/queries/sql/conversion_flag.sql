SELECT event_id, coalesce(goal IN ('1', '2'), false) AS is_conversion FROM touch_events
