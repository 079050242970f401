WITH cut AS (
    SELECT *, count(*) FILTER (is_contract) OVER history - is_contract::INT AS journey_no
    FROM window_events
    WINDOW history AS (PARTITION BY user_id ORDER BY ts_ms, event_id)
), touches AS (
    SELECT contract.event_id AS path, coalesce(touch.channel_profile, 'singleGoal') AS channels,
           coalesce(touch.ts_ms, 0) AS ts_ms
    FROM cut AS contract
    LEFT JOIN (SELECT * FROM cut WHERE NOT is_contract) AS touch USING (user_id, journey_no)
    WHERE contract.is_contract AND contract.ts_ms >= 1704834000000
), credited AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY path) AS last_ms,
           1 / count(DISTINCT channels) OVER (PARTITION BY path)
             / count(*) OVER (PARTITION BY path, channels) AS credit
    FROM touches
)
SELECT report, channels,
       strftime(epoch_ms(CASE report WHEN 'date_touch' THEN ts_ms WHEN 'date_conv' THEN last_ms END),
                '%Y-%m-%d') AS bucket,
       sum(credit) AS shapley_value
FROM (SELECT *, unnest(['date_touch', 'date_conv', 'general']) AS report FROM credited)
GROUP BY ALL
