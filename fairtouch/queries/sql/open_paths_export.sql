WITH tails AS (
    SELECT *, row_number() OVER backwards > 1 AS is_touch
    FROM window_events
    WHERE product_name IN ('cards', 'loans', 'deposits') AND src IN ('dcm', 'ga', 'bq')
    WINDOW backwards AS (PARTITION BY user_id ORDER BY ts_ms DESC, event_id DESC)
    QUALIFY NOT bool_or(is_contract) OVER backwards
)
SELECT coalesce(string_agg(channel_session, '=>' ORDER BY ts_ms, event_id) FILTER (is_touch),
                'singleGoal') AS user_pathr,
       coalesce(string_agg(ts_ms, '=>' ORDER BY ts_ms) FILTER (is_touch), '0') AS timeline
FROM tails
GROUP BY user_id
HAVING NOT bool_or(is_touch AND contains(channel_session, '=>'))
