SELECT event_id, channel AS channel_utm, channel_session, channel_profile, channel_ad,
       channel_creative
FROM distinct_events WHERE is_ad OR is_web
