WITH daily AS (
    SELECT channel, epoch_ms(last_ms)::DATE AS date_conv, sum(credit) AS credit
    FROM timed_touches WHERE aligned GROUP BY ALL
)
SELECT today.*,
       sum(IF(today.date_conv - past.date_conv < 7, past.credit, 0)) AS credit_7d,
       sum(IF(today.date_conv - past.date_conv < 7, 0, past.credit)) AS previous_7d
FROM (SELECT *, credit / sum(credit) OVER (PARTITION BY date_conv) AS day_share FROM daily) AS today
JOIN daily AS past USING (channel)
WHERE today.date_conv - past.date_conv BETWEEN 0 AND 13
GROUP BY ALL
