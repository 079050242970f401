SELECT channel, count(DISTINCT path_id) AS paths, count(*) FILTER (position = 1) AS opened,
       count(DISTINCT path_id) FILTER (position < n) AS assisted,
       count(*) FILTER (position = n) AS closed, count(DISTINCT path_id) FILTER (k = 1) AS alone,
       assisted / nullif(closed, 0) AS assist_ratio
FROM path_steps WHERE converted GROUP BY channel
