WITH cut AS (
    SELECT *, count(*) FILTER (converts) OVER history - converts::INT AS journey_no
    FROM (SELECT DISTINCT user_id, ts, event_id, event_type, event_type = 'purchase' AS converts
          FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL)
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, event_id, event_type)
), journeys AS (
    SELECT coalesce(list(DISTINCT event_type) FILTER (NOT converts), ['singleGoal']) AS members
    FROM cut GROUP BY user_id, journey_no HAVING bool_or(converts)
)
SELECT channels, sum(share) AS shapley_value
FROM (SELECT unnest(members) AS channels, 1 / len(members) AS share FROM journeys)
GROUP BY ALL
