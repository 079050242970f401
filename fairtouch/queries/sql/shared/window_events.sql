-- The known events from 3 up to 25 January 2024 at +03:00.
SELECT * FROM known_events
WHERE ts_ms >= 1704229200000 AND ts_ms < 1706130000000
  AND product_name IN ('cards', 'loans', 'deposits', 'insurance', 'leasing')
