SELECT DISTINCT path_id, date_conv FROM dated_touches
