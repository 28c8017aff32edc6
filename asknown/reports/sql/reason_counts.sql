-- Stored versions per ingestion month, type and change reason.
SELECT ingestion_month, version_type, reason, count(*) AS versions, count(DISTINCT purchase_id) AS purchases
FROM (
    SELECT date_trunc('month', transaction_date)::DATE AS ingestion_month, version_type, purchase_id,
        unnest(if(len(list_distinct(change_reason)) > 0, list_distinct(change_reason), ['NONE'])) AS reason
    FROM stored_history
)
GROUP BY ALL
