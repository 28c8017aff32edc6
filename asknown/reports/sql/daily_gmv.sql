-- Current daily GMV by subsidiary.
SELECT gmv_date AS date, subsidiary, sum(gmv_amount)::DECIMAL(28, 2) AS gmv, count(*) AS purchases
FROM ${current_rows}
GROUP BY ALL
HAVING date IS NOT NULL
ORDER BY date, subsidiary NULLS FIRST
