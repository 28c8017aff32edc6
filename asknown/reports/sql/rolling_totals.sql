-- Daily GMV with its seven-day sum, month to date and the day a week before.
WITH daily AS (SELECT date, subsidiary, coalesce(gmv, 0) AS gmv FROM ${daily_gmv})
SELECT d.date, d.subsidiary, d.gmv::DECIMAL(28, 2) AS gmv,
    (sum(e.gmv) FILTER (d.date - e.date < 7))::DECIMAL(28, 2) AS gmv_7d,
    (sum(e.gmv) FILTER (last_day(d.date) = last_day(e.date)))::DECIMAL(28, 2) AS gmv_month_to_date,
    coalesce(sum(e.gmv) FILTER (d.date - e.date = 7), 0)::DECIMAL(28, 2) AS gmv_week_before
FROM daily d JOIN daily e ON e.subsidiary IS NOT DISTINCT FROM d.subsidiary AND e.date <= d.date
GROUP BY d.date, d.subsidiary, d.gmv
