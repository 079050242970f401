SELECT *, conversions / paths AS conversion_rate,
       sum(conversions) OVER higher / sum(paths) OVER higher AS rate_at_least
FROM (
    SELECT source, frequency, count(*) AS paths, count(*) FILTER (converted) AS conversions
    FROM (SELECT converted, path_id, source, count(*) AS frequency FROM path_steps GROUP BY ALL)
    GROUP BY ALL
)
WINDOW higher AS (PARTITION BY source ORDER BY frequency DESC)
