SELECT path_id, position, credit AS shapley_value FROM path_steps WHERE converted
