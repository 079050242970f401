SELECT channel, sum(IF(converted, credit, 0)) AS converted_credit,
       sum(IF(converted, 0, credit)) AS open_credit, converted_credit / sum(credit) AS success_rate,
       success_rate / (SELECT nullif(avg(converted::INT), 0) FROM usable_paths) AS lift
FROM path_steps GROUP BY channel
