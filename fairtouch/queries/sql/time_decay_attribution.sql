WITH weighted AS (
    SELECT *, pow(0.5, (max(ts_ms) OVER (PARTITION BY path_id) - ts_ms) / 86400000 / 7) AS weight
    FROM timed_touches WHERE aligned
)
SELECT channel, sum(earned) AS decay_credit, sum(credit) AS shapley
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY path_id) AS earned FROM weighted)
GROUP BY ALL
