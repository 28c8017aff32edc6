-- The versions of 2023-02-05.
SELECT * FROM ${version_history} WHERE transaction_date = DATE '2023-02-05'
