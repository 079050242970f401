SELECT path_id, position, channel AS channels, ts_ms::VARCHAR AS date_touch,
       last_ms::VARCHAR AS date_conv, credit AS shapley_value
FROM timed_touches
