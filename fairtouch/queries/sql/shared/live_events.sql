-- The known events that arrived within 72 hours, cut into journeys after each contract.
SELECT *,
       count(*) FILTER (is_contract) OVER history - is_contract::INT AS journey_no,
       lead(ts_ms) OVER history AS next_ms
FROM known_events
WHERE epoch_us(received_at) - ts_ms * 1000 <= 72 * 3600000000
WINDOW history AS (PARTITION BY user_id ORDER BY ts_ms, event_id)
