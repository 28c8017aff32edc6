-- The stored rows that took effect, with the days during which they were current.
SELECT purchase_id, transaction_date AS known_from,
    lead(transaction_date) OVER (PARTITION BY purchase_id ORDER BY transaction_date) AS known_to,
    known_to IS NULL AS is_current, version_number, gmv_date, subsidiary, purchase_status, gmv_amount
FROM stored_history h
WHERE NOT EXISTS (
    FROM stored_history e
    WHERE e.purchase_id = h.purchase_id AND e.transaction_date < h.transaction_date
        AND e.version_number > h.version_number
)
