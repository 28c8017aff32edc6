-- Purchase events with their rank from oldest to newest, over the whole feed.
SELECT *, row_number() OVER (
    ORDER BY transaction_datetime, transaction_date, buyer_id NULLS FIRST, prod_item_id NULLS FIRST,
        order_date NULLS FIRST, release_date NULLS FIRST, producer_id NULLS FIRST, purchase_partition NULLS FIRST,
        prod_item_partition NULLS FIRST, purchase_total_value NULLS FIRST, purchase_status NULLS FIRST
) AS recency
FROM purchase_cdc
