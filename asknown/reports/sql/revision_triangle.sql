-- Each business month's GMV at every month end.
WITH cutoffs AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS cutoff_before
    FROM (SELECT DISTINCT last_day(transaction_date) AS as_of FROM stored_history)
),
months AS (
    SELECT as_of, cutoff_before, date_trunc('month', gmv_date)::DATE AS gmv_month,
        coalesce(sum(gmv_amount), 0)::DECIMAL(28, 2) AS gmv, count(*) AS purchases
    FROM ${rows_at_cutoffs}
    WHERE gmv_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.as_of, m.gmv_month, m.gmv, m.purchases, (m.gmv - coalesce(p.gmv, 0))::DECIMAL(28, 2) AS revision
FROM months m LEFT JOIN months p ON p.as_of = m.cutoff_before AND p.gmv_month = m.gmv_month
