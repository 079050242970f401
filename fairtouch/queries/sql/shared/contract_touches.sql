-- The touches of converting journeys, with their time to the contract.
SELECT touch.*, contract.event_id AS contract_id, contract.ts_ms - touch.ts_ms AS lag_ms
FROM journey_events AS touch
JOIN journey_events AS contract USING (user_id, journey_no)
WHERE contract.is_contract AND NOT touch.is_contract
