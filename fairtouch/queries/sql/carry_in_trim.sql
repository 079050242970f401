SELECT event_id, user_id, ts_ms, ts_ms < 1704834000000 AS carried_in
FROM distinct_events
WHERE user_id IS NOT NULL AND ts_ms >= 1704229200000 AND ts_ms < 1706130000000
QUALIFY NOT carried_in OR NOT bool_or(is_contract) OVER (
    PARTITION BY user_id, carried_in ORDER BY ts_ms DESC, event_id DESC)
