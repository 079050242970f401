SELECT channel, sum(IF(journey_no = 0, share, 0)) AS first_credit,
       sum(IF(journey_no = 0, 0, share)) AS repeat_credit, count(DISTINCT user_id) AS users
FROM contract_shares GROUP BY ALL
