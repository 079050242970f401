WITH respelled AS (
    SELECT path_id, channel AS spelling,
           array_to_string(list_transform(string_split(channel, '_>>_'), lambda field:
               coalesce(nullif(nfc_normalize(lower(trim(field, ' '))), ''), 'null')), '_>>_') AS name
    FROM path_steps WHERE converted
), shares AS (
    SELECT name, 1 / count(*) OVER (PARTITION BY path_id) AS share
    FROM (SELECT DISTINCT path_id, name FROM respelled)
)
SELECT name AS channel, credit, spellings
FROM (SELECT name, sum(share) AS credit FROM shares GROUP BY ALL)
JOIN (SELECT name, count(DISTINCT spelling) AS spellings FROM respelled GROUP BY ALL) USING (name)
