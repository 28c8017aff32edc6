-- The rows of `numbered` as versions, each typed and explained against the one before it in `predecessors`.
SELECT v.purchase_id, v.version_number,
    sha256(v.purchase_id || '|' || v.version_number) AS version_id,
    CASE WHEN v.version_number = 1 THEN 'INITIAL'
        WHEN len(v.missing_components) < len(p.missing_components) THEN 'LATE_ARRIVAL'
        ELSE 'RESTATEMENT'
    END AS version_type,
    v.order_date, v.release_date, v.gmv_date, v.purchase_gross_value, v.gmv_amount, v.is_gmv_eligible,
    v.gmv_ineligibility_reason, v.subsidiary, v.purchase_status, v.buyer_id, v.producer_id, v.product_id,
    v.item_quantity, v.is_complete, v.missing_components, v.version_valid_from_ts,
    'gmv_daily__' || v.transaction_date AS batch_id,
    v.payload_hash,
    if(v.version_number = 1, ['NEW'], list_filter([
        if(v.release_date IS DISTINCT FROM p.release_date, 'RELEASE_DATE_CHANGED', NULL),
        if(v.order_date IS DISTINCT FROM p.order_date, 'ORDER_DATE_CHANGED', NULL),
        if(v.purchase_status IS DISTINCT FROM p.purchase_status, 'STATUS_CHANGED', NULL),
        if(v.purchase_gross_value IS DISTINCT FROM p.purchase_gross_value, 'VALUE_CORRECTED', NULL),
        if(v.item_quantity IS DISTINCT FROM p.item_quantity, 'QUANTITY_CORRECTED', NULL),
        if(v.buyer_id IS DISTINCT FROM p.buyer_id, 'BUYER_CHANGED', NULL),
        if(v.producer_id IS DISTINCT FROM p.producer_id, 'PRODUCER_CHANGED', NULL),
        if(v.product_id IS DISTINCT FROM p.product_id, 'PRODUCT_CHANGED', NULL),
        if(v.subsidiary = p.subsidiary, NULL,
            if(p.subsidiary = 'UNKNOWN', 'SUBSIDIARY_ARRIVED_LATE', 'SUBSIDIARY_RESTATED')),
        if(len(v.missing_components) < len(p.missing_components), 'LATE_COMPONENT_ARRIVED', NULL)
    ], lambda label: label IS NOT NULL)) AS change_reason,
    v.src_purchase_event_ts, v.src_product_item_event_ts, v.src_extra_info_event_ts, v.transaction_date
FROM numbered v
LEFT JOIN predecessors p ON p.purchase_id = v.purchase_id AND p.version_number = v.version_number - 1
