-- The purchases behind the GMV of the subsidiary :subsidiary in the month :month (yyyymm), as known on the day :as_of.
-- Each purchase's row is chosen before the filters, so that they never bring an older version back.
WITH known AS (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY version_number DESC, transaction_date DESC) AS age
    FROM fct_purchase_gmv_history
    WHERE transaction_date <= :as_of
)
SELECT gmv_date, purchase_id, subsidiary, gmv_amount, is_gmv_eligible, gmv_ineligibility_reason,
    version_number, version_type, change_reason, batch_id, transaction_date
FROM known
WHERE age = 1 AND year(gmv_date) * 100 + month(gmv_date) = :month AND subsidiary = :subsidiary
ORDER BY gmv_date, purchase_id
