-- Monthly GMV by subsidiary, less the newest costs.
WITH costs AS (
    SELECT DISTINCT ON (purchase_id) purchase_id,
        try_cast(order_transaction_cost_vat_value::VARCHAR AS DECIMAL(18, 2)) AS tax,
        try_cast(order_transaction_cost_installment_value::VARCHAR AS DECIMAL(18, 2)) AS fee
    FROM order_cost_cdc
    ORDER BY purchase_id, transaction_datetime DESC, transaction_date DESC, purchase_partition DESC NULLS LAST,
        order_transaction_cost_vat_value DESC NULLS LAST, order_transaction_cost_installment_value DESC NULLS LAST
)
SELECT date_trunc('month', gmv_date)::DATE AS gmv_month, subsidiary, count(*) AS purchases,
    count(*) - count(costs.purchase_id) AS without_costs, sum(gmv_amount)::DECIMAL(28, 2) AS gmv,
    coalesce(sum(tax), 0)::DECIMAL(28, 2) AS vat, coalesce(sum(fee), 0)::DECIMAL(28, 2) AS installment_fees,
    (gmv - vat - installment_fees)::DECIMAL(28, 2) AS net_gmv
FROM ${current_facts} facts LEFT JOIN costs ON costs.purchase_id = facts.purchase_id
WHERE is_gmv_eligible
GROUP BY 1, 2
