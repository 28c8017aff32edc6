-- January's daily GMV at three cutoffs.
WITH cutoffs AS (SELECT unnest([DATE '2023-01-31', DATE '2023-03-31', DATE '2023-12-31']) AS as_of)
SELECT as_of, gmv_date AS date, subsidiary, sum(gmv_amount)::DECIMAL(28, 2) AS gmv, count(*) AS purchases
FROM ${rows_at_cutoffs}
WHERE strftime(gmv_date, '%Y-%m') = '2023-01'
GROUP BY ALL
