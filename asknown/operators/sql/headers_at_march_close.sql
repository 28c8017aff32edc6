-- Each purchase's newest event ingested by 2023-03-31.
SELECT * EXCLUDE (recency)
FROM ${ranked_headers}
WHERE transaction_date <= DATE '2023-03-31'
QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id)
