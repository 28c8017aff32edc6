-- The rows behind the domestic GMV of January 2023, as known on 2023-03-31.
SELECT gmv_date, purchase_id, subsidiary, gmv_amount, is_gmv_eligible, gmv_ineligibility_reason,
    version_number, version_type, change_reason, batch_id, transaction_date
FROM ${rows_at_march_close}
WHERE gmv_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31' AND subsidiary = 'nacional'
ORDER BY gmv_date, purchase_id
