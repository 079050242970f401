WITH walks AS (
    SELECT ['(start)'] || channels || [IF(converted, '(conversion)', '(open)')] AS states
    FROM usable_paths
)
SELECT from_state, to_state, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS probability
FROM (SELECT unnest(states[:-2]) AS from_state, unnest(states[2:]) AS to_state FROM walks)
GROUP BY from_state, to_state
