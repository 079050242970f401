SELECT src, received_at::DATE AS received_date, count(*) AS raw_rows,
       count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (user_id IS NULL) AS no_user,
       count(DISTINCT event_id) FILTER (utm_source IS NULL OR utm_source IN ('', 'null'))
           AS no_source,
       count(DISTINCT event_id) FILTER (list_bool_or(list_transform(
           [utm_source, utm_medium, utm_campaign, utm_content, utm_term],
           lambda tag: regexp_matches(tag, '=>|_>>_')))) AS has_separator,
       count(DISTINCT event_id) FILTER (received_at > epoch_ms(ts_ms) + INTERVAL 24 HOUR) AS late,
       count(DISTINCT event_id) FILTER (received_at < epoch_ms(ts_ms)) AS ahead
FROM touch_events
GROUP BY ALL
