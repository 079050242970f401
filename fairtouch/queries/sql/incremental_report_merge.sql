SELECT channel AS channels, date_touch, sum(credit) AS shapley_value,
       max(exported_at)::DATE AS last_export
FROM dated_touches GROUP BY ALL
