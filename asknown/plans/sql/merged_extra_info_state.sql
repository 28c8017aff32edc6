-- The newest extra info per key, and what merging the events after 2023-08-31 did to it.
SELECT * EXCLUDE (recency),
    CASE WHEN min(transaction_date) OVER (PARTITION BY purchase_id) > DATE '2023-08-31' THEN 'INSERTED'
        WHEN transaction_date > DATE '2023-08-31' THEN 'UPDATED'
        ELSE 'KEPT'
    END AS merge_action
FROM ${ranked_extra_info}
QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id)
