SELECT path_id, position,
       strftime(moment, '%Y') AS year,
       strftime(moment, '%Y-%m') AS month,
       strftime(moment, '%Y-%m-%d') AS day,
       strftime(moment, '%Y-%m-%d:%H') AS hour,
       strftime(moment, '%Y-%m-%d:%H-%M') AS minute,
       strftime(moment, '%Y-%m-%d:%H-%M-%S') AS second,
       strftime(moment, '%Y-%m-%d:%H-%M-%S=%-M%-S') AS milisecond,
       strftime(moment, '%Y-%m-%d:%H-%M-%S=%g') AS millisecond
FROM (SELECT *, epoch_ms(ts_ms) AS moment FROM timed_touches WHERE ts_ms IS NOT NULL)
