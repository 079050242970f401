WITH robots AS (
    SELECT user_id FROM known_events GROUP BY user_id, floor(ts_ms / 3600000) HAVING count(*) > 60
)
SELECT channel, sum(IF(robot, 0, share)) AS human_credit, sum(IF(robot, share, 0)) AS robot_credit
FROM (SELECT *, user_id IN (SELECT user_id FROM robots) AS robot FROM contract_shares)
GROUP BY ALL
