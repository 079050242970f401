WITH leaders AS (
    SELECT source FROM path_steps WHERE converted
    GROUP BY source ORDER BY count(DISTINCT path_id) DESC, source LIMIT 10
), seats AS (
    SELECT DISTINCT path_id, IF(source IN (SELECT source FROM leaders), source, '(other)') AS player
    FROM path_steps WHERE converted
), players AS (
    SELECT player, 1 << (row_number() OVER (ORDER BY player) - 1) AS flag FROM seats GROUP BY player
), coalitions AS (
    SELECT DISTINCT list(player ORDER BY player) AS members
    FROM range(2048) AS masks(mask) JOIN players ON mask & flag > 0 GROUP BY mask
), seen AS (
    SELECT held, count(*) AS paths
    FROM (SELECT list(player ORDER BY player) AS held FROM seats GROUP BY path_id) GROUP BY held
)
SELECT array_to_string(members, '=>') AS coalition, len(members) AS players,
       sum(IF(held = members, paths, 0))::BIGINT AS exact_paths,
       sum(IF(list_has_all(members, held), paths, 0))::BIGINT AS worth
FROM coalitions, seen
GROUP BY members
