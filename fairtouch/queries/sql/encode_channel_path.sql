SELECT user_id, journey_no,
       coalesce(string_agg(channel, '=>' ORDER BY seq) FILTER (is_touch), 'singleGoal') AS user_pathr,
       bool_or(is_touch AND contains(channel, '=>')) AS ambiguous
FROM journey_events GROUP BY ALL
