-- Monthly GMV from the feeds, with and without the purchases cancelled in lower case.
SELECT date_trunc('month', gmv_date)::DATE AS gmv_month, subsidiary,
    count(*) FILTER (purchase_status = 'cancelada') AS affected_purchases,
    sum(gmv_amount)::DECIMAL(28, 2) AS gmv,
    sum(if(purchase_status = 'cancelada', 0, gmv_amount))::DECIMAL(28, 2) AS proposed_gmv,
    (proposed_gmv - gmv)::DECIMAL(28, 2) AS impact
FROM ${current_facts}
WHERE gmv_date IS NOT NULL
GROUP BY 1, 2
