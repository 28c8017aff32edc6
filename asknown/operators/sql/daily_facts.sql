-- The fact row of each purchase on each day that touched it.
SELECT d.purchase_id, d.transaction_date, h.order_date, h.release_date, h.release_date AS gmv_date,
    h.purchase_status, h.buyer_id, h.producer_id, i.product_id, i.item_quantity,
    i.value_in_cents AS purchase_gross_value,
    coalesce(x.subsidiary, 'UNKNOWN') AS subsidiary,
    v.status IS NULL AND h.release_date IS NOT NULL AND h.purchase_status IS NOT NULL AS is_gmv_eligible,
    coalesce(upper(v.status), if(h.release_date IS NULL, 'NOT_RELEASED', NULL)) AS gmv_ineligibility_reason,
    if(is_gmv_eligible, coalesce(i.value_in_cents, 0), 0)::DECIMAL(18, 2) AS gmv_amount,
    if(i.recency IS NULL, ['product_item'], []) || if(x.recency IS NULL, ['purchase_extra_info'], [])
        AS missing_components,
    len(missing_components) = 0 AS is_complete,
    h.transaction_datetime AS src_purchase_event_ts,
    i.transaction_datetime AS src_product_item_event_ts,
    x.transaction_datetime AS src_extra_info_event_ts,
    greatest(h.transaction_datetime, i.transaction_datetime, x.transaction_datetime) AS version_valid_from_ts
FROM ${events_in_force} d
JOIN ${ranked_headers} h ON h.recency = d.header_rank
LEFT JOIN ${ranked_items} i ON i.recency = d.item_rank
LEFT JOIN ${ranked_extra_info} x ON x.recency = d.extra_rank
LEFT JOIN ${voiding_statuses} v ON v.status = h.purchase_status AND v.since <= d.transaction_date
