-- Each purchase's newest extra-info event ingested by 2023-03-31.
SELECT * EXCLUDE (recency)
FROM ${ranked_extra_info}
WHERE transaction_date <= DATE '2023-03-31'
QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id)
