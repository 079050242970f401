-- The paths with a channel.
SELECT * FROM split_paths WHERE len(channels) > 0
