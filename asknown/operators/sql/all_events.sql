-- The key and times of every event of the three feeds. Equal rows of a feed share a variant number.
SELECT 'purchase' AS feed, purchase_id, transaction_datetime, transaction_date, dense_rank() OVER (ORDER BY e) AS variant
FROM purchase_cdc e
UNION ALL
SELECT 'product_item', purchase_id, transaction_datetime, transaction_date, dense_rank() OVER (ORDER BY e)
FROM product_item_cdc e
UNION ALL
SELECT 'purchase_extra_info', purchase_id, transaction_datetime, transaction_date, dense_rank() OVER (ORDER BY e)
FROM extra_info_cdc e
