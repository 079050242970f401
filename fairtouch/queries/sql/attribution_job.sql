SELECT report, channel AS channels,
       CASE report WHEN 'date_touch' THEN date_touch WHEN 'date_conv' THEN date_conv END AS bucket,
       sum(credit) AS shapley_value
FROM (SELECT *, unnest(['date_touch', 'date_conv', 'general']) AS report FROM dated_touches)
GROUP BY ALL
