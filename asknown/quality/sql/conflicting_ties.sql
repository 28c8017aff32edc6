-- The different events of a purchase that share both times.
WITH events AS ${all_events},
ties AS (
    SELECT feed, purchase_id, transaction_datetime, transaction_date, count(DISTINCT variant) AS variants,
        count(*) AS row_count
    FROM events
    WHERE purchase_id IS NOT NULL
    GROUP BY ALL
    HAVING variants > 1
)
SELECT *, NOT EXISTS (
    FROM events o
    WHERE o.feed = t.feed AND o.purchase_id = t.purchase_id AND o.transaction_datetime > t.transaction_datetime
        AND o.transaction_date <= t.transaction_date
) AS decides_state
FROM ties t
