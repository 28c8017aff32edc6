-- How daily GMV by subsidiary differs between 2023-11-30 and now.
WITH stored AS (
    SELECT gmv_date AS date, subsidiary, sum(gmv_amount)::DECIMAL(28, 2) AS gmv, count(*) AS purchases
    FROM (WITH cutoffs AS (SELECT DATE '2023-11-30' AS as_of) FROM ${rows_at_cutoffs})
    WHERE gmv_date IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(b.date, a.date) AS date, coalesce(b.subsidiary, a.subsidiary) AS subsidiary,
    CASE WHEN b.date IS NULL THEN 'INSERT' WHEN a.date IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS merge_action,
    b.gmv AS gmv_before, a.gmv AS gmv_after, b.purchases AS purchases_before, a.purchases AS purchases_after
FROM stored b FULL JOIN ${daily_gmv} a ON a.date = b.date AND a.subsidiary IS NOT DISTINCT FROM b.subsidiary
WHERE a.gmv IS DISTINCT FROM b.gmv OR a.purchases IS DISTINCT FROM b.purchases
