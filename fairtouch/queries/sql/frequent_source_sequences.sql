WITH RECURSIVE matched(path_id, items, reached) AS (
    SELECT path_id, []::VARCHAR[], 0::BIGINT FROM usable_paths WHERE converted
    UNION ALL
    SELECT path_id, list_append(items, source), min(position)
    FROM matched JOIN path_steps USING (path_id)
    WHERE converted AND position > reached AND len(items) < 3
    GROUP BY ALL
), total AS (
    SELECT count(*) AS all_paths FROM usable_paths WHERE converted
)
SELECT array_to_string(items, '=>') AS sources, len(items) AS sequence_length, count(*) AS paths,
       count(*) / all_paths AS support
FROM matched, total
WHERE len(items) > 1
GROUP BY items, all_paths
HAVING 100 * count(*) >= all_paths
