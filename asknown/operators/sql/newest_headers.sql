-- The newest event of each purchase that has an id.
SELECT * EXCLUDE (recency)
FROM ${ranked_headers}
WHERE purchase_id IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id)
