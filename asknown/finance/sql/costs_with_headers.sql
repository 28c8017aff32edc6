-- Each cost event with the header in force at its event time.
WITH headers AS ${ranked_headers},
costs AS (
    SELECT *, (
        SELECT max(recency) FROM headers h
        WHERE h.purchase_id = c.purchase_id AND h.transaction_datetime <= c.transaction_datetime
    ) AS header_rank
    FROM order_cost_cdc c
)
SELECT c.purchase_id, c.transaction_datetime, c.transaction_date, c.order_transaction_cost_vat_value AS vat_value,
    c.order_transaction_cost_installment_value AS installment_value, h.transaction_datetime AS header_event_ts,
    h.purchase_status, h.release_date, h.producer_id
FROM costs c LEFT JOIN headers h ON h.recency = c.header_rank
