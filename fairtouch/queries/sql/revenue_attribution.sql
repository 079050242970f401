SELECT channel, epoch_ms(ts_ms + 10800000)::DATE AS conversion_date, sum(share) AS credit,
       sum(share * coalesce(revenue_cents, 0)) AS revenue_cents
FROM contract_shares GROUP BY ALL
