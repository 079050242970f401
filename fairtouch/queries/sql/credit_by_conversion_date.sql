SELECT channel AS channels, date_conv, sum(credit) AS shapley_value FROM dated_touches GROUP BY ALL
