SELECT status, IF(status = 'accepted', epoch_ms(ts_ms + 10800000)::DATE, NULL) AS event_date,
       count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (is_contract) AS conversions
FROM (
    SELECT *, CASE WHEN NOT (is_ad OR is_web) THEN 'unknown_source'
                   WHEN user_id IS NULL THEN 'no_user'
                   WHEN epoch_ms(ts_ms) NOT BETWEEN received_at - INTERVAL 30 DAY
                                                AND received_at + INTERVAL 1 HOUR THEN 'bad_time'
                   ELSE 'accepted' END AS status
    FROM distinct_events
)
GROUP BY ALL
