-- Like events_in_force, with the item found through the item id of the header in force.
WITH headers AS ${ranked_headers}, items AS ${ranked_items}, extras AS ${ranked_extra_info},
own AS (
    SELECT purchase_id, transaction_date,
        (SELECT max(recency) FROM headers e
         WHERE e.purchase_id = t.purchase_id AND e.transaction_date <= t.transaction_date) AS header_rank,
        (SELECT max(recency) FROM extras e
         WHERE e.purchase_id = t.purchase_id AND e.transaction_date <= t.transaction_date) AS extra_rank
    FROM ${touched_purchases_via_items} t
)
SELECT own.*,
    (SELECT max(recency) FROM items e
     WHERE e.prod_item_id = h.prod_item_id AND e.transaction_date <= own.transaction_date) AS item_rank
FROM own JOIN headers h ON h.recency = own.header_rank
