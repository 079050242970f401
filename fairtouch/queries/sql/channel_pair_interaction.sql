WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY channel) AS holders
    FROM (SELECT DISTINCT path_id, k, channel FROM path_steps WHERE converted)
)
SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS paths,
       sum(1 / (a.k - 1)) AS interaction,
       count(*) * (SELECT count(*) FROM usable_paths WHERE converted) / a.holders / b.holders AS lift
FROM members AS a JOIN members AS b ON a.path_id = b.path_id AND a.channel < b.channel
GROUP BY a.channel, b.channel, a.holders, b.holders
