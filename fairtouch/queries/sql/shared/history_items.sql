-- The items of the histories in which every item is one tagged channel with a time.
SELECT user_id, position, regexp_replace(tagged, '::_get@(no_)?conv$', '') AS channel, ts_ms,
       ends_with(tagged, '::_get@conv') AS is_conversion
FROM (
    SELECT *, map_keys(item)[1] AS tagged, map_values(item)[1] AS ts_ms
    FROM (SELECT user_id, unnest(history) AS item, generate_subscripts(history, 1) AS position
          FROM tagged_histories)
)
QUALIFY bool_and(coalesce(
    cardinality(item) = 1 AND ts_ms IS NOT NULL AND regexp_matches(tagged, '::_get@(no_)?conv$'),
    false
)) OVER (PARTITION BY user_id)
