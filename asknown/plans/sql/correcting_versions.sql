-- The versions that take the outlet's purchases from their current stored rows to what its feeds say today.
WITH purchase_cdc AS (FROM outlet_purchase_feed),
product_item_cdc AS (FROM outlet_item_feed),
extra_info_cdc AS (FROM outlet_extra_info_feed),
stored_history AS (FROM outlet_history),
days AS (SELECT transaction_date FROM ${all_events} UNION SELECT transaction_date FROM outlet_history),
predecessors AS ${current_rows},
candidates AS (SELECT *, ${content_digest} AS payload_hash FROM ${current_facts}),
numbered AS (
    SELECT c.*, coalesce(p.version_number, 0) + 1 AS version_number,
        (SELECT max(transaction_date) + 1 FROM days) AS transaction_date
    FROM candidates c LEFT JOIN predecessors p USING (purchase_id)
    WHERE (
        c.payload_hash, c.order_date, c.release_date, c.gmv_date, c.purchase_status, c.buyer_id, c.producer_id,
        c.product_id, c.item_quantity, c.purchase_gross_value, c.subsidiary, c.is_gmv_eligible, c.gmv_amount
    ) IS DISTINCT FROM (
        p.payload_hash, p.order_date, p.release_date, p.gmv_date, p.purchase_status, p.buyer_id, p.producer_id,
        p.product_id, p.item_quantity, p.purchase_gross_value, p.subsidiary, p.is_gmv_eligible, p.gmv_amount
    )
)
SELECT * FROM ${explained_versions}
