-- Every event once, with its channel at each depth.
SELECT *,
       IF(is_web, concat_ws('_>>_', channel, coalesce(ga_sessioncount, 'null')), channel)
           AS channel_session,
       IF(is_ad, concat_ws('_>>_', coalesce(interaction_type, 'null'), channel,
                           coalesce(profile_id, 'null')), channel) AS channel_profile,
       IF(is_ad, concat_ws('_>>_', channel_profile, coalesce(ad_id, 'null')), channel) AS channel_ad,
       IF(is_ad, concat_ws('_>>_', channel_ad, coalesce(creative_id, 'null')), channel)
           AS channel_creative
FROM (
    SELECT DISTINCT *,
           coalesce(src IN ('adriver', 'dcm'), false) AS is_ad,
           coalesce(src IN ('ga', 'bq'), false) AS is_web,
           coalesce(goal = '1', false) AS is_contract,
           concat_ws('_>>_', coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'),
                     coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'),
                     coalesce(utm_term, 'null')) AS channel
    FROM touch_events
)
