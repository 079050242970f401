SELECT channel, source, sum(nested) AS nested_credit, sum(1 / k) AS flat_credit
FROM (
    SELECT *, 1 / count(DISTINCT source) OVER (PARTITION BY path_id)
                / count(*) OVER (PARTITION BY path_id, source) AS nested
    FROM (SELECT DISTINCT path_id, k, channel, source FROM path_steps WHERE converted)
)
GROUP BY ALL
