-- The purchases whose current GMV differs from what the ledger has booked.
WITH sides AS (
    SELECT purchase_id, gmv_amount, version_id FROM ${current_rows}
    UNION ALL BY NAME
    SELECT DISTINCT ON (entry_id) purchase_id, amount, entry_id FROM finance_ledger
)
SELECT purchase_id, coalesce(max(gmv_amount), 0) AS gmv, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS booked,
    count(entry_id) AS entries, (gmv - booked)::DECIMAL(28, 2) AS difference,
    CASE WHEN count(version_id) = 0 THEN 'NOT_IN_HISTORY' WHEN entries = 0 THEN 'NOT_IN_LEDGER'
        ELSE 'AMOUNT_DIFFERS'
    END AS finding
FROM sides
GROUP BY purchase_id
HAVING difference <> 0
