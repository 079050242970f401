SELECT converted, touches, count(*) AS paths, max(share) AS cumulative_share,
       median(duration)::DOUBLE AS median_duration_ms
FROM (
    SELECT converted, IF(channels = ['singleGoal'], 0, len(channels)) AS touches,
           list_max(times) - list_min(times) AS duration,
           cume_dist() OVER (PARTITION BY converted ORDER BY touches) AS share
    FROM usable_paths WHERE readable AND len(channels) = len(times)
)
GROUP BY ALL
