-- Daily GMV by subsidiary as it was known at the end of the ingestion day :as_of.
WITH known AS (
    SELECT max(struct(version_number, transaction_date, gmv_date, subsidiary, gmv_amount)) AS purchase
    FROM fct_purchase_gmv_history
    WHERE transaction_date <= :as_of
    GROUP BY purchase_id
)
SELECT purchase.gmv_date AS date, purchase.subsidiary, sum(purchase.gmv_amount) AS gmv, count(*) AS purchases
FROM known
WHERE purchase.gmv_date IS NOT NULL
GROUP BY ALL
ORDER BY date, subsidiary
