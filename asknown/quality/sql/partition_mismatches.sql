-- The purchases whose newest item, extra info or cost lies in another partition than their newest header names.
WITH headers AS ${newest_headers},
items AS (FROM ${ranked_items} QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id)),
extras AS (FROM ${ranked_extra_info} QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id)),
costs AS (
    SELECT DISTINCT ON (purchase_id) * FROM order_cost_cdc
    ORDER BY purchase_id, transaction_datetime DESC, transaction_date DESC, purchase_partition DESC NULLS LAST
),
pairs AS (
    SELECT 'product_item_cdc' AS table_name, h.prod_item_partition AS header_partition, i.prod_item_partition AS own
    FROM headers h JOIN items i USING (purchase_id)
    UNION ALL
    SELECT 'extra_info_cdc', h.purchase_partition, x.purchase_partition FROM headers h JOIN extras x USING (purchase_id)
    UNION ALL
    SELECT 'order_cost_cdc', h.purchase_partition, c.purchase_partition FROM headers h JOIN costs c USING (purchase_id)
)
SELECT table_name, header_partition, count(*) AS purchases,
    count(*) - count(*) FILTER (own = header_partition) AS mismatched
FROM pairs
GROUP BY 1, 2
