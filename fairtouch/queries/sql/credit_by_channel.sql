SELECT channel AS channels, sum(credit) AS shapley_value FROM timed_touches GROUP BY ALL
