WITH trimmed AS (
    SELECT *, ts_ms >= 1704834000000 AS in_window
    FROM history_items
    QUALIFY in_window OR position > coalesce(
        max(position) FILTER (is_conversion AND NOT in_window) OVER (PARTITION BY user_id), 0)
), cut AS (
    SELECT *, row_number() OVER history AS seq,
           count(*) FILTER (is_conversion) OVER history - is_conversion::INT AS journey_no,
           NOT is_conversion AND lead(position) OVER history IS NOT NULL AS is_touch
    FROM trimmed
    WINDOW history AS (PARTITION BY user_id ORDER BY in_window, position)
)
SELECT user_id, journey_no, bool_or(is_conversion) AS converted,
       coalesce(string_agg(channel, '=>' ORDER BY seq) FILTER (is_touch), 'singleGoal') AS user_pathr,
       coalesce(string_agg(ts_ms, '=>' ORDER BY seq) FILTER (is_touch), '0') AS timeline
FROM cut
GROUP BY user_id, journey_no
HAVING NOT bool_or(is_touch AND contains(channel, '=>'))
