-- The versions of 2023-08-10 when items are linked by item id.
SELECT * FROM ${version_history_with_shared_items} WHERE transaction_date = DATE '2023-08-10'
