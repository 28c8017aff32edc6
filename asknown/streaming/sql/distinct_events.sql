-- Each purchase event once, whenever it was ingested.
SELECT DISTINCT * EXCLUDE (transaction_date) FROM purchase_cdc
