-- The faults of each feed's daily delivery.
WITH events AS ${all_events},
judged AS (
    SELECT *, timezone('UTC', transaction_datetime)::DATE AS event_day, EXISTS (
        FROM events o
        WHERE o.feed = e.feed AND o.purchase_id = e.purchase_id AND o.transaction_datetime > e.transaction_datetime
            AND o.transaction_date < e.transaction_date
    ) AS is_stale
    FROM events e
)
SELECT feed, transaction_date, count(*) AS row_count, count(*) - count(DISTINCT variant) AS copies,
    count(*) - count(purchase_id) AS keyless, count(*) FILTER (transaction_date > event_day) AS late,
    count(*) FILTER (transaction_date < event_day) AS early, count(*) FILTER (is_stale) AS stale
FROM judged
GROUP BY ALL
