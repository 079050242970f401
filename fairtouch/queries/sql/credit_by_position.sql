SELECT *, credit / sum(credit) OVER (PARTITION BY channel) AS share
FROM (SELECT channel, position, count(*) AS touches, sum(credit) AS credit
      FROM path_steps WHERE converted GROUP BY ALL)
