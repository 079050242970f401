SELECT path_id, position, channel, ts_ms FROM timed_touches
