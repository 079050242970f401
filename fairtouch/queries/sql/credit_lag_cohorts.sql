SELECT *, sum(credit) OVER (PARTITION BY source, date_touch ORDER BY date_conv) AS credit_to_date
FROM (
    SELECT source, epoch_ms(ts_ms)::DATE AS date_touch, epoch_ms(last_ms)::DATE AS date_conv,
           sum(credit) AS credit
    FROM timed_touches WHERE aligned GROUP BY ALL
)
