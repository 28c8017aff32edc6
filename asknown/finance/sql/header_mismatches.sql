-- The purchases whose header total differs from the value of their item.
WITH items AS (SELECT * FROM ${ranked_items} QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id))
SELECT purchase_id, producer_id, try_cast(purchase_total_value::VARCHAR AS DECIMAL(18, 2)) AS header_value,
    value_in_cents AS item_value, (header_value::DECIMAL(28, 2) - item_value)::DECIMAL(19, 2) AS difference
FROM ${newest_headers} LEFT JOIN items USING (purchase_id)
WHERE header_value IS NOT NULL AND header_value IS DISTINCT FROM item_value
