WITH latest AS (
    SELECT *, regexp_replace(user_pathr, '(=>)+$', '') AS path
    FROM delivered_lines
    QUALIFY rank() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1
), paths AS (
    SELECT file_name, list_distinct(string_split(path, '=>')) AS members
    FROM latest WHERE line_no > 1 AND path != ''
)
SELECT channels, sum(share) AS shapley_value, count(DISTINCT file_name) AS files
FROM (SELECT file_name, unnest(members) AS channels, 1 / len(members) AS share FROM paths)
GROUP BY ALL
