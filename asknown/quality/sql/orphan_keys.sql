-- The ids used by other feeds that no purchase header has.
WITH uses AS (
    SELECT 'product_item_cdc' AS table_name, 'purchase_id' AS column_name, purchase_id AS key_value, transaction_date
    FROM product_item_cdc
    UNION ALL SELECT 'extra_info_cdc', 'purchase_id', purchase_id, transaction_date FROM extra_info_cdc
    UNION ALL SELECT 'order_cost_cdc', 'purchase_id', purchase_id, transaction_date FROM order_cost_cdc
    UNION ALL SELECT 'product_item_cdc', 'prod_item_id', prod_item_id, transaction_date FROM product_item_cdc
),
known AS (
    SELECT 'purchase_id' AS column_name, purchase_id AS key_value FROM purchase_cdc
    UNION SELECT 'prod_item_id', prod_item_id FROM purchase_cdc
)
SELECT table_name, column_name, key_value, count(*) AS row_count, min(transaction_date) AS first_ingested,
    max(transaction_date) AS last_ingested
FROM uses ANTI JOIN known USING (column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
