SELECT path_id, position, channel, credit AS shapley_value FROM path_steps WHERE converted
