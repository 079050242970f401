WITH flagged AS (
    SELECT *, bool_or(is_contract) OVER (PARTITION BY user_id, product_name) AS converted_before
    FROM known_events
    WHERE ts_ms < 1707080400000 AND product_name NOT IN ('', 'null')
    QUALIFY NOT bool_or(is_contract) OVER (
        PARTITION BY user_id, product_name ORDER BY ts_ms DESC, event_id DESC)
)
SELECT user_id, product_name, count(*) AS events, count(DISTINCT channel) AS distinct_channels,
       max(ts_ms) AS last_ms, last(channel ORDER BY ts_ms, event_id) AS last_channel,
       converted_before
FROM flagged
GROUP BY user_id, product_name, converted_before
HAVING last_ms >= 1705870800000
