-- The moves from one status to the next.
WITH runs AS (
    SELECT purchase_id, purchase_status, transaction_date
    FROM stored_history
    WINDOW days AS (PARTITION BY purchase_id ORDER BY transaction_date)
    QUALIFY row_number() OVER days = 1 OR purchase_status IS DISTINCT FROM lag(purchase_status) OVER days
)
SELECT r.purchase_status AS from_status, n.purchase_status AS to_status, count(*) AS transitions,
    count(DISTINCT r.purchase_id) AS purchases, avg(n.transaction_date - r.transaction_date) AS mean_days,
    max(n.transaction_date - r.transaction_date)::INT AS max_days
FROM runs r ASOF JOIN runs n ON r.purchase_id = n.purchase_id AND r.transaction_date < n.transaction_date
GROUP BY ALL
