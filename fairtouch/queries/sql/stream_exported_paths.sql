WITH touches AS (
    SELECT contract.event_id AS path, coalesce(touch.channel, 'singleGoal') AS channels,
           coalesce(touch.ts_ms, 0) AS touch_ms
    FROM journey_events AS contract
    LEFT JOIN contract_touches AS touch ON touch.contract_id = contract.event_id
    WHERE contract.is_contract
), credited AS (
    SELECT *, max(touch_ms) OVER (PARTITION BY path) AS last_ms,
           1 / count(DISTINCT channels) OVER (PARTITION BY path)
             / count(*) OVER (PARTITION BY path, channels) AS credit
    FROM touches
    QUALIFY NOT bool_or(contains(channels, '=>')) OVER (PARTITION BY path)
)
SELECT report, channels,
       strftime(epoch_ms(CASE report WHEN 'date_touch' THEN touch_ms WHEN 'date_conv' THEN last_ms END),
                '%Y-%m-%d') AS bucket,
       sum(credit) AS shapley_value
FROM (SELECT *, unnest(['date_touch', 'date_conv', 'general']) AS report FROM credited)
GROUP BY ALL
