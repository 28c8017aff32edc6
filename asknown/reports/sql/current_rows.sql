-- Each purchase's current row in the stored history.
SELECT DISTINCT ON (purchase_id) *
FROM stored_history
ORDER BY purchase_id, version_number DESC, transaction_date DESC
