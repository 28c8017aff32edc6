-- An expression: the digest of a row's business content.
sha256(array_to_string(list_transform([
    order_date::VARCHAR, release_date::VARCHAR, gmv_date::VARCHAR, purchase_status, buyer_id::VARCHAR,
    producer_id::VARCHAR, product_id::VARCHAR, item_quantity::VARCHAR, purchase_gross_value::VARCHAR, subsidiary,
    is_gmv_eligible::VARCHAR, gmv_amount::VARCHAR
], lambda text: coalesce(text, '<null>')), '|'))
