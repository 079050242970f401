SELECT report, channel AS channels,
       strftime(epoch_ms(CASE report WHEN 'date_touch' THEN ts_ms WHEN 'date_conv' THEN last_ms END),
                '%Y-%m') AS bucket,
       sum(credit) AS shapley_value
FROM (SELECT *, unnest(['date_touch', 'date_conv', 'general']) AS report FROM timed_touches)
GROUP BY ALL
