SELECT contract.event_id, contract.user_id, click.event_id AS click_id, click.utm_campaign,
       contract.ts_ms - click.ts_ms AS lag_ms
FROM (SELECT * FROM live_events WHERE is_web AND is_contract) AS contract
LEFT JOIN (SELECT * FROM live_events WHERE is_ad AND interaction_type = 'click') AS click
    ON click.user_id = contract.user_id
   AND click.ts_ms BETWEEN contract.ts_ms - 604800000 AND contract.ts_ms
QUALIFY row_number() OVER (
    PARTITION BY contract.event_id ORDER BY click.ts_ms DESC, click.event_id DESC) = 1
