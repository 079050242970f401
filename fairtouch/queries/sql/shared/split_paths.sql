-- Both exports with their two lists, which are empty where a string has no items.
SELECT *,
       IF(path_text = '', [], string_split(path_text, '=>')) AS channels,
       IF(time_text = '', [], string_split(time_text, '=>')) AS time_items,
       list_transform(channels, lambda channel: split_part(channel, '_>>_', 1)) AS sources,
       list_transform(time_items, lambda item: try_cast(item AS BIGINT)) AS times,
       list_bool_and(list_transform(time_items, lambda item: regexp_full_match(item, '[0-9]{1,13}')))
           AS readable
FROM (
    SELECT *,
           regexp_replace(coalesce(user_pathr, ''), '(=>)+$', '') AS path_text,
           regexp_replace(coalesce(timeline, ''), '(=>)+$', '') AS time_text
    FROM (SELECT true AS converted, * FROM conversion_paths
          UNION ALL SELECT false, * FROM open_paths)
)
