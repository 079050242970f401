WITH daily AS (
    SELECT source, last_ms // 86400000 AS day, sum(credit) AS earned
    FROM timed_touches WHERE aligned GROUP BY ALL
), runs AS (
    SELECT DISTINCT source, day + later AS last_day, days, last_day - days AS baseline_end
    FROM daily, range(21) AS shifts(later), range(1, 8) AS lengths(days)
    WHERE last_day <= (SELECT max(day) FROM daily)
), sums AS (
    SELECT source, last_day, days,
           sum(IF(day > baseline_end, earned, 0)) / days AS credit,
           max(IF(day > baseline_end, earned, 0)) AS best_day,
           sum(IF(baseline_end - day BETWEEN 0 AND 13, earned, 0)) / 14 AS expected,
           sum(IF(baseline_end - day BETWEEN 0 AND 13, earned ^ 2, 0)) / 14 AS squares
    FROM runs JOIN daily USING (source)
    WHERE day <= last_day
    GROUP BY source, last_day, days
    HAVING bool_or(baseline_end - day BETWEEN 13 AND 27)
)
SELECT source, DATE '1970-01-01' + last_day::INT AS date_conv, credit, expected,
       sqrt(greatest(squares - expected ^ 2, expected, 1) / days) AS deviation,
       (credit - expected) / deviation AS score, days
FROM sums
WHERE round(abs(score), 6) >= 3 AND (days = 1 OR round(best_day - expected, 6) < 0)
QUALIFY row_number() OVER (PARTITION BY source, last_day ORDER BY round(abs(score), 6) DESC, days) = 1
