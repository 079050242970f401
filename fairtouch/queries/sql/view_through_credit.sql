WITH contacts AS (
    SELECT DISTINCT contract_id, channel,
           CASE WHEN is_web THEN 'visit' WHEN interaction_type = 'click' THEN 'click' ELSE 'view'
           END AS kind
    FROM contract_touches
    WHERE kind != 'view' OR lag_ms <= 86400000
)
SELECT coalesce(channel, 'singleGoal') AS channel, coalesce(kind, 'none') AS kind,
       sum(share) AS credit
FROM (
    SELECT *, 1 / count(*) OVER (PARTITION BY contract_id) AS share
    FROM (SELECT event_id AS contract_id FROM known_events WHERE is_contract)
    LEFT JOIN contacts USING (contract_id)
)
GROUP BY ALL
