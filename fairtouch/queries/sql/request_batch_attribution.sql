WITH parsed AS (
    SELECT request_id, lower(achieve_mode) AS mode, channel_depth,
           list_transform([date_thold, date_start, date_finish], lambda text:
               epoch_ms(try_cast(regexp_extract(text, '\d{4}-\d\d-\d\d') AS DATE)) - 10800000) AS ms,
           list_transform(string_split(target_numbers, ','), lambda item: trim(item, ' ')) AS goals,
           list_transform(string_split(product_name, ','), lambda item: trim(item, ' ')) AS products,
           list_transform(string_split(source_platform, ','), lambda item: trim(item, ' ')) AS srcs
    FROM report_requests
    WHERE COLUMNS(*) IS NOT NULL
), scoped AS (
    SELECT request_id, mode, ms[2] AS start_ms, user_id, ts_ms, event_id,
           coalesce(list_contains(goals, goal) AND goal != '0', false) AS converts,
           CASE channel_depth WHEN 'session' THEN channel_session WHEN 'profile' THEN channel_profile
                WHEN 'ad' THEN channel_ad WHEN 'creative' THEN channel_creative ELSE channel
           END AS channels
    FROM parsed JOIN known_events ON ts_ms >= ms[1] AND ts_ms < ms[3]
    WHERE ms[1] <= ms[2] AND ms[2] < ms[3] AND mode IN ('true', 'false')
      AND list_has_all(['adriver', 'dcm', 'ga', 'bq'], srcs)
      AND list_contains(products, product_name) AND list_contains(srcs, src)
), cut AS (
    SELECT *, count(*) FILTER (converts) OVER history - converts::INT AS journey_no,
           NOT converts AND lead(ts_ms) OVER history IS NOT NULL AS is_touch
    FROM scoped
    WINDOW history AS (PARTITION BY request_id, user_id ORDER BY ts_ms, event_id)
), journeys AS (
    SELECT request_id, coalesce(list(DISTINCT channels) FILTER (is_touch), ['singleGoal']) AS members
    FROM cut
    GROUP BY request_id, mode, user_id, journey_no
    HAVING IF(mode = 'true', bool_or(converts AND ts_ms >= start_ms), NOT bool_or(converts))
)
SELECT request_id, channels, sum(share) AS shapley_value
FROM (SELECT request_id, unnest(members) AS channels, 1 / len(members) AS share FROM journeys)
GROUP BY ALL
