-- Item events with their rank from oldest to newest, and their value in cents.
SELECT *, try_cast(purchase_value::VARCHAR AS DECIMAL(18, 2)) AS value_in_cents, row_number() OVER (
    ORDER BY transaction_datetime, transaction_date, purchase_id NULLS FIRST, prod_item_id NULLS FIRST,
        prod_item_partition NULLS FIRST, product_id NULLS FIRST, item_quantity NULLS FIRST, purchase_value NULLS FIRST
) AS recency
FROM product_item_cdc
