-- The stored versions with the same hash as the one before.
SELECT purchase_id, transaction_date, version_number, lag(version_number) OVER versions AS previous_version,
    lag(transaction_date) OVER versions AS previous_date, payload_hash
FROM stored_history
WINDOW versions AS (PARTITION BY purchase_id ORDER BY version_number, transaction_date)
QUALIFY payload_hash = lag(payload_hash) OVER versions
