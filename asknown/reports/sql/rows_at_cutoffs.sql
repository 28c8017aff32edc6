-- Each purchase's stored row as of each day in `cutoffs`, which the enclosing statement defines.
SELECT DISTINCT ON (as_of, purchase_id) *
FROM cutoffs JOIN stored_history ON transaction_date <= as_of
ORDER BY as_of, purchase_id, version_number DESC, transaction_date DESC
