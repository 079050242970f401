-- One row per touch, with its path's touches (n) and distinct channels (k).
SELECT *,
       split_part(channel, '_>>_', 1) AS source,
       1 / k / count(*) OVER (PARTITION BY converted, path_id, channel) AS credit
FROM (
    SELECT converted, path_id, n, k, unnest(channels) AS channel, unnest(range(1, n + 1)) AS position
    FROM (SELECT *, len(channels) AS n, len(list_distinct(channels)) AS k FROM usable_paths)
)
