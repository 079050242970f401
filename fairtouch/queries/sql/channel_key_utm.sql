SELECT event_id, channel FROM distinct_events WHERE is_ad OR is_web
