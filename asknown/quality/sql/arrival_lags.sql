-- How long components trail their headers, by the month of the header.
SELECT date_trunc('month', first_seen)::DATE AS cohort_month, component, count(*) AS purchases,
    count(*) - count(days) AS never_arrived, count(*) FILTER (days < 0) AS arrived_early,
    count(*) FILTER (days > 7) AS over_limit,
    list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS p50_days,
    list(days ORDER BY days NULLS LAST)[(95 * count(days) + 99) // 100] AS p95_days,
    max(days) AS max_days
FROM (SELECT *, (arrived_on - first_seen)::INT AS days FROM ${first_arrivals})
GROUP BY 1, 2
