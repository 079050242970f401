-- The events with a user and a channel rule.
SELECT * FROM distinct_events WHERE user_id IS NOT NULL AND (is_ad OR is_web)
