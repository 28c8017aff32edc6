-- The newest event of each item id.
SELECT prod_item_id, * EXCLUDE (prod_item_id, recency, value_in_cents)
FROM ${ranked_items}
QUALIFY recency = max(recency) OVER (PARTITION BY prod_item_id)
