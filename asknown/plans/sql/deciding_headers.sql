-- The purchase events that were the newest at the end of their ingestion day.
SELECT * EXCLUDE (recency)
FROM ${ranked_headers}
WHERE purchase_id IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id ORDER BY transaction_date)
