-- The purchases whose subsidiary has been unknown for more than seven days on 2023-12-31.
SELECT purchase_id, first_seen, (DATE '2023-12-31' - first_seen)::INT AS days_waiting,
    list_contains(missing_components, 'purchase_extra_info') IS TRUE AS extra_info_missing, producer_id, gmv_amount
FROM ${current_rows}
JOIN (SELECT purchase_id, min(transaction_date) AS first_seen FROM stored_history GROUP BY 1) USING (purchase_id)
WHERE subsidiary = 'UNKNOWN' AND days_waiting > 7
