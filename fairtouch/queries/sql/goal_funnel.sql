SELECT first_source AS utm_source, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (goal = '2') AS applicants,
       count(DISTINCT user_id) FILTER (is_contract) AS customers,
       count(DISTINCT user_id) FILTER (is_contract AND has_applied) AS signed_after_applying,
       signed_after_applying / nullif(applicants, 0) AS close_rate
FROM (
    SELECT *, first(coalesce(utm_source, 'null')) OVER history AS first_source,
           bool_or(goal = '2') OVER history AS has_applied
    FROM known_events
    WINDOW history AS (PARTITION BY user_id ORDER BY ts_ms, event_id)
)
GROUP BY first_source
