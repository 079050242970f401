SELECT event_id, utm_source, utm_content
FROM touch_events
WHERE utm_source NOT IN ('', 'null') AND utm_content NOT IN ('', 'null')
