WITH pairs AS (
    SELECT DISTINCT product_name, goal AS target
    FROM known_events WHERE product_name NOT IN ('', 'null') AND goal NOT IN ('', 'null', '0')
), cut AS (
    SELECT *, count(*) FILTER (converts) OVER history - converts::INT AS journey_no
    FROM (SELECT *, coalesce(goal = target, false) AS converts
          FROM known_events JOIN pairs USING (product_name))
    WINDOW history AS (PARTITION BY product_name, target, user_id ORDER BY ts_ms, event_id)
), journeys AS (
    SELECT product_name, target,
           coalesce(list(DISTINCT channel) FILTER (NOT converts), ['singleGoal']) AS members
    FROM cut GROUP BY product_name, target, user_id, journey_no HAVING bool_or(converts)
)
SELECT product_name, target AS goal, channel, sum(share) AS credit
FROM (SELECT *, unnest(members) AS channel, 1 / len(members) AS share FROM journeys)
GROUP BY ALL
