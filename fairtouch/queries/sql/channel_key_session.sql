SELECT event_id, channel_session AS channel FROM distinct_events WHERE is_ad OR is_web
