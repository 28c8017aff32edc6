-- All versions that the feeds give, by purchase.
SELECT purchase_id, version_number AS v, transaction_date AS ingested_on, version_type, subsidiary, gmv_date,
    gmv_amount, is_gmv_eligible AS eligible, purchase_status AS status, is_complete AS complete, change_reason
FROM ${version_history}
ORDER BY purchase_id, v
