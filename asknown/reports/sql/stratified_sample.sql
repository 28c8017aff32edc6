-- The 25 versions with the lowest ids of each ingestion month and version type.
WITH drawn AS (
    SELECT purchase_id, transaction_date, date_trunc('month', transaction_date)::DATE AS ingestion_month,
        version_type, version_number, gmv_amount, count(*) OVER stratum AS stratum_rows
    FROM stored_history
    WINDOW stratum AS (PARTITION BY last_day(transaction_date), version_type)
    QUALIFY row_number() OVER (stratum ORDER BY version_id, purchase_id, transaction_date) <= 25
)
SELECT *, stratum_rows / count(*) OVER (PARTITION BY ingestion_month, version_type) AS weight FROM drawn
