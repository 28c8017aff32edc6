-- The purchases with an event on each ingestion day.
SELECT transaction_date, purchase_id,
    'purchase' IN list(feed) AS in_purchase,
    'product_item' IN list(feed) AS in_product_item,
    'purchase_extra_info' IN list(feed) AS in_extra_info
FROM ${all_events}
WHERE purchase_id IS NOT NULL
GROUP BY transaction_date, purchase_id
