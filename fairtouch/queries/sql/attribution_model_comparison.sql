SELECT channel, sum(credit) AS shapley, sum((position = 1)::DOUBLE) AS first_touch,
       sum((position = n)::DOUBLE) AS last_touch, sum(1 / n) AS linear,
       sum(CASE WHEN n = 1 THEN 1 WHEN n = 2 THEN 0.5 WHEN position IN (1, n) THEN 0.4
                ELSE 0.2::DOUBLE / (n - 2) END) AS position_based
FROM path_steps WHERE converted GROUP BY ALL
