-- Each contract's distinct channels with their equal shares.
SELECT user_id, journey_no, ts_ms, revenue_cents,
       coalesce(touched.channel, 'singleGoal') AS channel,
       1 / count(*) OVER (PARTITION BY event_id) AS share
FROM journey_events
LEFT JOIN (SELECT DISTINCT contract_id, channel FROM contract_touches) AS touched
    ON contract_id = event_id
WHERE is_contract
