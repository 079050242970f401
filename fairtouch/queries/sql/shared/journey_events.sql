-- The known events, cut into journeys after each contract.
SELECT *,
       bool_or(is_contract) OVER journey AS converted,
       seq < max(seq) OVER journey AS is_touch
FROM (
    SELECT *,
           row_number() OVER history AS seq,
           count(*) FILTER (is_contract) OVER history - is_contract::INT AS journey_no
    FROM known_events
    WINDOW history AS (PARTITION BY user_id ORDER BY ts_ms, event_id)
)
WINDOW journey AS (PARTITION BY user_id, journey_no)
