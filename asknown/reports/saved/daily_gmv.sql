-- Daily GMV by subsidiary as it is known now. A refunded purchase adds nothing but still counts.
SELECT gmv_date AS date, subsidiary, sum(gmv_amount) AS gmv, count(*) AS purchases
FROM vw_purchase_gmv_current
WHERE gmv_date IS NOT NULL
GROUP BY ALL
ORDER BY date, subsidiary
