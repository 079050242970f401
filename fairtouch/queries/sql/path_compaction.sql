WITH runs AS (
    SELECT * FROM path_steps
    QUALIFY channel IS DISTINCT FROM
        lag(channel) OVER (PARTITION BY converted, path_id ORDER BY position)
)
SELECT path, count(*) FILTER (converted) AS conversions,
       count(*) FILTER (NOT converted) AS non_conversions
FROM (SELECT converted, string_agg(channel, '=>' ORDER BY position) AS path
      FROM runs GROUP BY converted, path_id)
GROUP BY ALL
