SELECT coalesce(utm_source, 'null') AS utm_source, strftime(epoch_ms(ts_ms), '%Y-%m-%d:%H') AS hour,
       count(*) AS events, count(*) FILTER (is_ad AND interaction_type = 'view') AS ad_views,
       count(*) FILTER (is_ad AND interaction_type = 'click') AS ad_clicks,
       count(*) FILTER (is_contract) AS conversions
FROM live_events GROUP BY ALL
