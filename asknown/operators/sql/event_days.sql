-- The ingestion days with their volumes and the gaps between them.
SELECT transaction_date,
    count(*) FILTER (feed = 'purchase') AS purchase_events,
    count(*) FILTER (feed = 'product_item') AS item_events,
    count(*) FILTER (feed = 'purchase_extra_info') AS extra_info_events,
    (transaction_date - lag(transaction_date) OVER (ORDER BY transaction_date) - 1)::INT AS idle_days_before
FROM ${all_events}
GROUP BY transaction_date
ORDER BY transaction_date
