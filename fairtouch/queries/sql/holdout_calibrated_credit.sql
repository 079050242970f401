WITH known AS (
    SELECT DISTINCT *, coalesce(goal = '1', false) AS is_contract
    FROM trial_events WHERE user_id IS NOT NULL AND src IN ('adriver', 'dcm', 'ga', 'bq')
), cut AS (
    SELECT *, count(*) FILTER (is_contract) OVER backwards AS contracts_ahead
    FROM known
    WINDOW backwards AS (PARTITION BY user_id ORDER BY ts_ms DESC, event_id DESC)
), shares AS (
    SELECT campaign, 1 / count(*) OVER (PARTITION BY user_id, contracts_ahead) AS share
    FROM (SELECT DISTINCT user_id, contracts_ahead, coalesce(utm_campaign, 'null') AS campaign
          FROM cut WHERE contracts_ahead > 0 AND NOT is_contract)
), outcomes AS (
    SELECT DISTINCT *, EXISTS (
        SELECT 1 FROM known
        WHERE is_contract AND known.user_id = draw.user_id
          AND ts_ms - assigned_ms BETWEEN 1 AND 168 * 3600000
    )::INT AS converted
    FROM campaign_holdouts AS draw WHERE held_out IS NOT NULL
), rates AS (
    SELECT utm_campaign,
           count(*) FILTER (NOT held_out) AS treated_users,
           count(*) FILTER (held_out) AS held_out_users,
           avg(converted) FILTER (NOT held_out) AS treated_rate,
           avg(converted) FILTER (held_out) AS held_out_rate
    FROM outcomes GROUP BY utm_campaign
)
SELECT utm_campaign, coalesce(earned, 0) AS credit, rates.* EXCLUDE (utm_campaign),
       treated_users * (treated_rate - held_out_rate) AS extra_conversions,
       treated_users * sqrt(treated_rate * (1 - treated_rate) / treated_users
                            + held_out_rate * (1 - held_out_rate) / held_out_users) AS standard_error,
       extra_conversions / earned AS calibration
FROM rates
LEFT JOIN (SELECT campaign, sum(share) AS earned FROM shares GROUP BY campaign) ON campaign = utm_campaign
