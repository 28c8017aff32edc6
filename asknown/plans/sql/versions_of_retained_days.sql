-- The versions of the days from 2023-10-01 on.
SELECT * FROM ${version_history} WHERE transaction_date >= DATE '2023-10-01'
