-- Each producer's counted purchases with the GMV accumulated so far.
SELECT purchase_id, producer_id, gmv_date, gmv_amount, row_number() OVER lines AS line_number,
    (sum(gmv_amount) OVER lines)::DECIMAL(28, 2) AS running_gmv
FROM ${current_facts}
WHERE is_gmv_eligible AND producer_id IS NOT NULL
WINDOW lines AS (PARTITION BY producer_id ORDER BY gmv_date, purchase_id)
