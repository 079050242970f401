SELECT channel AS channels, date_touch, sum(credit) AS shapley_value FROM dated_touches GROUP BY ALL
