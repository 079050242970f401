SELECT path_id, generate_subscripts(times, 1) AS position,
       strftime(epoch_ms(unnest(times)), '%Y-%m-%d:%H') AS label
FROM split_paths WHERE converted AND readable
