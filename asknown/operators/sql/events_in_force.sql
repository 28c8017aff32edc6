-- For each purchase and day that touched it, the rank of its newest event in each feed.
WITH headers AS ${ranked_headers}, items AS ${ranked_items}, extras AS ${ranked_extra_info}
SELECT purchase_id, transaction_date,
    (SELECT max(recency) FROM headers e
     WHERE e.purchase_id = t.purchase_id AND e.transaction_date <= t.transaction_date) AS header_rank,
    (SELECT max(recency) FROM items e
     WHERE e.purchase_id = t.purchase_id AND e.transaction_date <= t.transaction_date) AS item_rank,
    (SELECT max(recency) FROM extras e
     WHERE e.purchase_id = t.purchase_id AND e.transaction_date <= t.transaction_date) AS extra_rank
FROM ${touched_purchases} t
