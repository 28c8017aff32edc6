-- Each ledger entry with the stored row known on its posting day.
SELECT DISTINCT ON (e.entry_id) e.entry_id, e.purchase_id, e.posted_on, e.amount, k.version_number AS known_version,
    k.gmv_amount AS known_gmv, k.subsidiary AS known_subsidiary,
    if(k.version_id IS NULL, NULL,
        (k.gmv_amount, k.gmv_date, k.subsidiary) IS DISTINCT FROM (c.gmv_amount, c.gmv_date, c.subsidiary)
    ) AS restated_since
FROM finance_ledger e
LEFT JOIN stored_history k ON k.purchase_id = e.purchase_id AND k.transaction_date <= e.posted_on
LEFT JOIN ${current_rows} c ON c.purchase_id = e.purchase_id
ORDER BY e.entry_id, k.version_number DESC, k.transaction_date DESC
