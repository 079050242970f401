-- The timed touches with their UTC day and that of their path's last listed time.
SELECT *,
       strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS date_touch,
       strftime(epoch_ms(last_ms), '%Y-%m-%d') AS date_conv
FROM timed_touches
