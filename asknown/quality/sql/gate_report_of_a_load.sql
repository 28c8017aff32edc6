-- The gate's report on the versions that the feeds give by 2023-12-31, and whether it lets them through.
WITH stored_history AS (SELECT * FROM ${version_history} WHERE transaction_date <= DATE '2023-12-31')
SELECT *, bool_and(ok OR severity = 'WARNING') OVER () AS published
FROM ${gate_report}
