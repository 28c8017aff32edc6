-- Where the outlet's stored history differs from a replay of its feeds.
WITH purchase_cdc AS (FROM outlet_purchase_feed),
product_item_cdc AS (FROM outlet_item_feed),
extra_info_cdc AS (FROM outlet_extra_info_feed),
pairs AS (
    SELECT purchase_id, transaction_date,
        CASE WHEN r.version_id IS NULL THEN 'REMOVED' WHEN s.version_id IS NULL THEN 'ADDED' ELSE 'CHANGED' END
            AS outcome,
        list_filter([
            if(s.version_number IS DISTINCT FROM r.version_number, 'version_number', NULL),
            if(s.version_type IS DISTINCT FROM r.version_type, 'version_type', NULL),
            if(s.order_date IS DISTINCT FROM r.order_date, 'order_date', NULL),
            if(s.release_date IS DISTINCT FROM r.release_date, 'release_date', NULL),
            if(s.gmv_date IS DISTINCT FROM r.gmv_date, 'gmv_date', NULL),
            if(s.purchase_gross_value IS DISTINCT FROM r.purchase_gross_value, 'purchase_gross_value', NULL),
            if(s.gmv_amount IS DISTINCT FROM r.gmv_amount, 'gmv_amount', NULL),
            if(s.is_gmv_eligible IS DISTINCT FROM r.is_gmv_eligible, 'is_gmv_eligible', NULL),
            if(s.subsidiary IS DISTINCT FROM r.subsidiary, 'subsidiary', NULL),
            if(s.purchase_status IS DISTINCT FROM r.purchase_status, 'purchase_status', NULL),
            if(s.buyer_id IS DISTINCT FROM r.buyer_id, 'buyer_id', NULL),
            if(s.producer_id IS DISTINCT FROM r.producer_id, 'producer_id', NULL),
            if(s.product_id IS DISTINCT FROM r.product_id, 'product_id', NULL),
            if(s.item_quantity IS DISTINCT FROM r.item_quantity, 'item_quantity', NULL),
            if(s.is_complete IS DISTINCT FROM r.is_complete, 'is_complete', NULL),
            if(s.payload_hash IS DISTINCT FROM r.payload_hash, 'payload_hash', NULL)
        ], lambda name: name IS NOT NULL AND s.version_id IS NOT NULL AND r.version_id IS NOT NULL) AS changed_columns,
        s.version_number AS stored_version, r.version_number AS replayed_version,
        s.gmv_amount AS stored_gmv, r.gmv_amount AS replayed_gmv
    FROM outlet_history s FULL JOIN ${version_history} r USING (purchase_id, transaction_date)
)
SELECT *, min(transaction_date) OVER () AS replay_from
FROM pairs
WHERE outcome <> 'CHANGED' OR len(changed_columns) > 0
