WITH RECURSIVE members AS (
    SELECT DISTINCT converted, path_id, source FROM path_steps
), supported(converted, path_id, items) AS (
    SELECT converted, path_id, []::VARCHAR[] FROM usable_paths
    UNION ALL
    SELECT converted, path_id, list_append(items, source) AS grown
    FROM supported JOIN members USING (converted, path_id)
    WHERE len(items) = 0 OR source > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY grown) >= (SELECT count(*) FROM usable_paths)
)
SELECT array_to_string(items, '=>') AS sources, len(items) AS set_size, count(*) AS paths,
       avg(converted::INT) AS conversion_rate
FROM supported WHERE len(items) > 0 GROUP BY items
