-- The versions of 2023-08-10.
SELECT * FROM ${version_history} WHERE transaction_date = DATE '2023-08-10'
