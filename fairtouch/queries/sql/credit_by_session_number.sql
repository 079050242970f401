SELECT coalesce(utm_source, 'null') AS utm_source,
       coalesce(ga_sessioncount, 'null') AS ga_sessioncount,
       count(*) AS touches, sum(earned) AS credit
FROM (
    SELECT *, 1 / count(DISTINCT channel_session) OVER (PARTITION BY contract_id)
                / count(*) OVER (PARTITION BY contract_id, channel_session) AS earned
    FROM contract_touches
)
WHERE is_web
GROUP BY ALL
