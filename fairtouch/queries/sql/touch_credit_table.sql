SELECT path_id, position, channel AS channels, date_touch, date_conv, credit AS shapley_value
FROM dated_touches
