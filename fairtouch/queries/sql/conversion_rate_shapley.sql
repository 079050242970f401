WITH leaders AS (
    SELECT source FROM path_steps
    GROUP BY source ORDER BY count(DISTINCT (converted, path_id)) DESC, source LIMIT 10
), seats AS (
    SELECT DISTINCT converted, path_id,
           IF(source IN (SELECT source FROM leaders), source, '(other)') AS player
    FROM path_steps
), players AS (
    SELECT player, count(*) AS paths, 1 << (row_number() OVER (ORDER BY player) - 1) AS flag,
           count(*) OVER ()::INT AS n
    FROM seats GROUP BY player
), seen AS (
    SELECT held, count(*) AS paths, count(*) FILTER (converted) AS conversions
    FROM (SELECT converted, bit_or(flag) AS held
          FROM seats JOIN players USING (player) GROUP BY converted, path_id)
    GROUP BY held
), game AS (
    SELECT mask, bit_count(mask) AS size, coalesce(sum(conversions) / sum(paths), 0) AS worth
    FROM range(2048) AS masks(mask) LEFT JOIN seen ON held & mask = held GROUP BY mask
)
SELECT player, paths,
       sum((joined.worth - earlier.worth)
           * factorial(earlier.size) * factorial(n - earlier.size - 1) / factorial(n))
           AS shapley_value
FROM players
JOIN game AS earlier ON earlier.mask & flag = 0 AND earlier.mask < 1 << n
JOIN game AS joined ON joined.mask = earlier.mask + flag
GROUP BY ALL
