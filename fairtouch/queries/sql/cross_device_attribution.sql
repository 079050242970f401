WITH cut AS (
    SELECT *, count(*) FILTER (is_contract) OVER history - is_contract::INT AS journey_no
    FROM (SELECT *, unnest([false, true]) AS stitched,
                 unnest([user_id, coalesce(person_id, user_id)]) AS visitor
          FROM known_events LEFT JOIN linked_persons USING (user_id))
    WINDOW history AS (PARTITION BY stitched, visitor ORDER BY ts_ms, event_id)
), journeys AS (
    SELECT stitched,
           coalesce(list(DISTINCT channel) FILTER (NOT is_contract), ['singleGoal']) AS members
    FROM cut GROUP BY stitched, visitor, journey_no HAVING bool_or(is_contract)
)
SELECT channel, sum(IF(stitched, 0, share)) AS device_credit,
       sum(IF(stitched, share, 0)) AS person_credit
FROM (SELECT stitched, unnest(members) AS channel, 1 / len(members) AS share FROM journeys)
GROUP BY ALL
