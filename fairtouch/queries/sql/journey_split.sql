SELECT *, bool_or(is_conversion) OVER (PARTITION BY user_id, journey_no) AS converted
FROM (
    SELECT event_id, user_id, row_number() OVER history AS seq, is_conversion,
           count(*) FILTER (is_conversion) OVER history - is_conversion::INT AS journey_no
    FROM (SELECT *, coalesce(goal IN ('1', '2'), false) AS is_conversion FROM distinct_events)
    WHERE user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts_ms, event_id)
)
