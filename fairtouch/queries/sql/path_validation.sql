SELECT converted, path_id,
       CASE WHEN len(channels) = 0 THEN 'no_path'
            WHEN len(times) = 0 THEN 'no_timeline'
            WHEN NOT readable THEN 'bad_time'
            WHEN len(channels) != len(times) THEN 'length_mismatch'
            WHEN list_contains(channels, '') THEN 'empty_channel'
            WHEN len(list_filter(range(2, len(times) + 1), lambda i: times[i] < times[i - 1])) > 0
                THEN 'time_order'
            WHEN user_pathr LIKE '%=>' OR timeline LIKE '%=>' THEN 'trailing_separator'
       END AS reason,
       len(channels) AS channel_count, len(times) AS time_count
FROM split_paths
WHERE reason IS NOT NULL
