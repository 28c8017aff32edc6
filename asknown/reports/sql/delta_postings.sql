-- The day-to-day differences in the GMV of each business day and subsidiary.
WITH cutoffs AS (
    SELECT transaction_date AS as_of FROM stored_history UNION SELECT transaction_date - 1 FROM stored_history
),
cells AS (
    SELECT as_of, gmv_date, subsidiary, coalesce(sum(gmv_amount), 0) AS gmv
    FROM ${rows_at_cutoffs}
    WHERE gmv_date IS NOT NULL
    GROUP BY ALL
),
sides AS (
    SELECT as_of AS transaction_date, gmv_date, subsidiary, gmv AS today, 0 AS yesterday FROM cells
    UNION ALL
    SELECT as_of + 1, gmv_date, subsidiary, 0, gmv FROM cells
)
SELECT transaction_date, gmv_date, subsidiary,
    (sum(today) - sum(yesterday))::DECIMAL(28, 2) AS delta, sum(today)::DECIMAL(28, 2) AS gmv_after
FROM sides
WHERE transaction_date IN (SELECT transaction_date FROM stored_history)
GROUP BY ALL
HAVING delta <> 0
