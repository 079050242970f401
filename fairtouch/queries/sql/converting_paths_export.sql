WITH cut AS (
    SELECT *, count(*) FILTER (converts) OVER history - converts::INT AS journey_no
    FROM (SELECT *, coalesce(goal IN ('1', '2'), false) AS converts FROM window_events)
    WHERE product_name IN ('cards', 'loans', 'deposits')
    WINDOW history AS (PARTITION BY user_id ORDER BY ts_ms, event_id)
)
SELECT coalesce(string_agg(channel_creative, '=>' ORDER BY ts_ms, event_id) FILTER (NOT converts),
                'singleGoal') AS user_pathr,
       coalesce(string_agg(ts_ms, '=>' ORDER BY ts_ms) FILTER (NOT converts), '0') AS timeline
FROM cut
GROUP BY user_id, journey_no
HAVING bool_or(converts AND ts_ms >= 1704834000000)
   AND NOT bool_or(NOT converts AND contains(channel_creative, '=>'))
