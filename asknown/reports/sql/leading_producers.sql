-- The ten producers with the most GMV of each month, now and at the month's end.
WITH cutoffs AS (
    SELECT DISTINCT last_day(gmv_date) AS as_of FROM stored_history UNION SELECT DATE '9999-12-31'
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY as_of, gmv_month ORDER BY gmv DESC, producer_id)::INT AS place
    FROM (
        SELECT as_of, date_trunc('month', gmv_date)::DATE AS gmv_month, producer_id,
            coalesce(sum(gmv_amount), 0)::DECIMAL(28, 2) AS gmv
        FROM ${rows_at_cutoffs}
        WHERE gmv_date IS NOT NULL AND producer_id IS NOT NULL
        GROUP BY ALL
    )
)
SELECT n.gmv_month, n.place, n.producer_id, n.gmv, c.gmv AS gmv_at_close, c.place AS place_at_close
FROM placed n
LEFT JOIN placed c ON c.gmv_month = n.gmv_month AND c.producer_id = n.producer_id AND c.as_of = last_day(n.gmv_month)
WHERE n.as_of = DATE '9999-12-31' AND n.place <= 10
