-- The purchases touched on each ingestion day, directly or through the item that they then hold.
WITH headers AS ${ranked_headers},
direct AS (
    SELECT transaction_date, purchase_id FROM purchase_cdc
    UNION
    SELECT transaction_date, purchase_id FROM extra_info_cdc
),
possible AS (
    SELECT DISTINCT i.transaction_date, p.purchase_id, prod_item_id
    FROM product_item_cdc i JOIN purchase_cdc p USING (prod_item_id)
),
reached AS (
    SELECT p.transaction_date, p.purchase_id
    FROM possible p JOIN headers h ON h.purchase_id = p.purchase_id AND h.transaction_date <= p.transaction_date
    GROUP BY p.transaction_date, p.purchase_id, p.prod_item_id
    HAVING first(h.prod_item_id ORDER BY h.recency DESC) = p.prod_item_id
)
SELECT transaction_date, purchase_id,
    direct.purchase_id IS NOT NULL AS touched_directly, reached.purchase_id IS NOT NULL AS touched_by_item
FROM direct FULL JOIN reached USING (transaction_date, purchase_id)
WHERE purchase_id IS NOT NULL
