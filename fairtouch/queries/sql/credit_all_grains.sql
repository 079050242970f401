WITH labelled AS (
    SELECT channel, credit,
           strftime(moment, '%Y') AS year,
           strftime(moment, '%Y-%m') AS month,
           strftime(moment, '%Y-%m-%d') AS day,
           strftime(moment, '%Y-%m-%d:%H') AS hour,
           strftime(moment, '%Y-%m-%d:%H-%M') AS minute,
           strftime(moment, '%Y-%m-%d:%H-%M-%S') AS second,
           strftime(moment, '%Y-%m-%d:%H-%M-%S=%-M%-S') AS milisecond,
           strftime(moment, '%Y-%m-%d:%H-%M-%S=%g') AS millisecond
    FROM (SELECT *, epoch_ms(ts_ms) + INTERVAL 3 HOUR AS moment FROM timed_touches)
)
SELECT grain, channel AS channels, date_touch, sum(credit) AS shapley_value
FROM labelled UNPIVOT INCLUDE NULLS (
    date_touch FOR grain IN (year, month, day, hour, minute, second, milisecond, millisecond)
)
GROUP BY ALL
