WITH creatives AS (
    SELECT utm_campaign, creative_id, sum(earned) AS credit
    FROM (
        SELECT *, 1 / count(DISTINCT channel_creative) OVER (PARTITION BY contract_id)
                    / count(*) OVER (PARTITION BY contract_id, channel_creative) AS earned
        FROM contract_touches
    )
    WHERE is_ad AND utm_campaign NOT IN ('', 'null') AND creative_id NOT IN ('', 'null')
    GROUP BY ALL
)
SELECT utm_campaign,
       row_number() OVER (PARTITION BY utm_campaign ORDER BY round(credit, 6) DESC, creative_id)
           AS place,
       creative_id, credit
FROM creatives
QUALIFY place <= 3
