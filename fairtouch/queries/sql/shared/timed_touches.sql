-- The positions of readable converting paths, the shorter list padded with nulls.
SELECT slots.*, channel, source, credit
FROM (
    SELECT path_id, exported_at, aligned, last_ms, unnest(times) AS ts_ms, unnest(places) AS position
    FROM (
        SELECT *, len(channels) = len(times) AS aligned, times[-1] AS last_ms,
               range(1, greatest(len(channels), len(times)) + 1) AS places
        FROM usable_paths WHERE converted AND readable
    )
) AS slots
LEFT JOIN (SELECT * FROM path_steps WHERE converted) USING (path_id, position)
