-- The purchases whose item depends on how items are linked.
WITH items AS ${ranked_items},
by_purchase AS (SELECT * FROM items QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id)),
by_item AS (SELECT * FROM items QUALIFY recency = max(recency) OVER (PARTITION BY prod_item_id))
SELECT h.purchase_id, h.prod_item_id, p.product_id AS product_by_purchase, i.product_id AS product_by_item,
    p.item_quantity AS quantity_by_purchase, i.item_quantity AS quantity_by_item,
    p.value_in_cents AS value_by_purchase, i.value_in_cents AS value_by_item
FROM ${newest_headers} h
LEFT JOIN by_purchase p ON p.purchase_id = h.purchase_id
LEFT JOIN by_item i ON i.prod_item_id = h.prod_item_id
WHERE (p.product_id, p.item_quantity, p.value_in_cents) IS DISTINCT FROM (i.product_id, i.item_quantity, i.value_in_cents)
