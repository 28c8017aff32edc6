-- Each purchase's latest fact row.
SELECT DISTINCT ON (purchase_id) * EXCLUDE (transaction_date)
FROM ${daily_facts}
ORDER BY purchase_id, transaction_date DESC
