-- The current GMV of every purchase in the feeds.
SELECT purchase_id, version_number AS v, subsidiary, gmv_date, gmv_amount, purchase_status AS status,
    gmv_ineligibility_reason AS why_not
FROM ${current_rows_from_feeds}
ORDER BY purchase_id
