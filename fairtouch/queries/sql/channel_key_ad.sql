SELECT event_id, channel_ad AS channel FROM distinct_events WHERE is_ad OR is_web
