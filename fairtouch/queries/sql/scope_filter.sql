SELECT event_id, src, product_name
FROM touch_events WHERE src IN ('dcm', 'ga') AND product_name IN ('cards', 'loans', 'deposits')
