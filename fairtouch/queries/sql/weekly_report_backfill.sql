WITH weeks AS (
    SELECT DATE '2024-01-01' + 7 * number::INT AS week_start,
           epoch_ms(week_start) - 10800000 AS start_ms
    FROM range(5) AS numbers(number)
), cut AS (
    SELECT *, count(*) FILTER (is_contract) OVER history - is_contract::INT AS journey_no
    FROM weeks JOIN known_events ON ts_ms >= start_ms - 604800000 AND ts_ms < start_ms + 604800000
    WINDOW history AS (PARTITION BY week_start, user_id ORDER BY ts_ms, event_id)
), journeys AS (
    SELECT week_start,
           coalesce(list(DISTINCT channel) FILTER (NOT is_contract), ['singleGoal']) AS members
    FROM cut
    GROUP BY week_start, user_id, journey_no
    HAVING bool_or(is_contract AND ts_ms >= start_ms)
)
SELECT week_start, channels, sum(share) AS shapley_value
FROM (SELECT week_start, unnest(members) AS channels, 1 / len(members) AS share FROM journeys)
GROUP BY ALL
