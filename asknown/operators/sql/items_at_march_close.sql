-- Each purchase's newest item event ingested by 2023-03-31.
SELECT * EXCLUDE (recency, value_in_cents)
FROM ${ranked_items}
WHERE transaction_date <= DATE '2023-03-31'
QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id)
