SELECT user_id, journey_no, event_id, channel FROM journey_events WHERE is_touch
