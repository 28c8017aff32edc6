-- Each feed's daily volume against the median of the 30 days before.
WITH events AS ${all_events},
calendar AS (
    SELECT transaction_date, unnest(['purchase', 'product_item', 'purchase_extra_info']) AS feed
    FROM (
        SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
            AS transaction_date
        FROM events
    )
),
counts AS (
    SELECT feed, transaction_date, count(variant) AS row_count
    FROM calendar LEFT JOIN events USING (feed, transaction_date)
    GROUP BY ALL
)
SELECT c.feed, c.transaction_date, c.row_count, median(e.row_count)::DOUBLE AS baseline,
    CASE WHEN baseline IS NULL OR baseline = 0 THEN 'UNJUDGED' WHEN c.row_count = 0 THEN 'SILENT'
        WHEN c.row_count > 5 * baseline THEN 'SPIKE' WHEN c.row_count < baseline / 5 THEN 'DROP' ELSE 'NORMAL'
    END AS finding
FROM counts c LEFT JOIN counts e ON e.feed = c.feed AND c.transaction_date - e.transaction_date BETWEEN 1 AND 30
GROUP BY c.feed, c.transaction_date, c.row_count
