-- The old and the new value of each field that a stored version changed.
WITH fields AS (
    SELECT purchase_id, transaction_date, version_number,
        unnest(['order_date', 'release_date', 'purchase_status', 'buyer_id', 'producer_id', 'product_id',
            'item_quantity', 'purchase_gross_value', 'subsidiary']) AS field_name,
        unnest([order_date::VARCHAR, release_date::VARCHAR, purchase_status, buyer_id::VARCHAR, producer_id::VARCHAR,
            product_id::VARCHAR, item_quantity::VARCHAR, purchase_gross_value::VARCHAR, subsidiary]) AS new_value
    FROM stored_history
)
SELECT purchase_id, transaction_date, field_name, version_number, lag(new_value) OVER versions AS old_value, new_value
FROM fields
WINDOW versions AS (PARTITION BY purchase_id, field_name ORDER BY version_number, transaction_date)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
