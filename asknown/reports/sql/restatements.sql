-- The purchases whose GMV differs from what was known on 2023-03-31.
SELECT now.purchase_id, past.gmv_date AS gmv_date_before, now.gmv_date AS gmv_date_after,
    past.subsidiary AS subsidiary_before, now.subsidiary AS subsidiary_after,
    ifnull(past.gmv_amount, 0) AS gmv_before, ifnull(now.gmv_amount, 0) AS gmv_after,
    (gmv_after::DECIMAL(28, 2) - gmv_before)::DECIMAL(19, 2) AS delta, now.change_reason AS latest_reason
FROM ${current_rows} now LEFT JOIN ${rows_at_march_close} past ON past.purchase_id = now.purchase_id
WHERE (now.gmv_amount, now.gmv_date, now.subsidiary) IS DISTINCT FROM (past.gmv_amount, past.gmv_date, past.subsidiary)
ORDER BY now.purchase_id
