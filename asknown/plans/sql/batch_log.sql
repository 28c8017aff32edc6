-- The log of a load of all days.
WITH touched AS (SELECT transaction_date, count(DISTINCT purchase_id) AS n FROM ${all_events} GROUP BY 1)
SELECT transaction_date AS batch_date, 'gmv_daily__' || transaction_date AS batch_id, n AS touched_purchases,
    count(version_id) AS versions,
    count(*) FILTER (version_type = 'INITIAL') AS initial_versions,
    count(*) FILTER (version_type = 'LATE_ARRIVAL') AS late_arrivals,
    count(*) FILTER (version_type = 'RESTATEMENT') AS restatements
FROM touched LEFT JOIN ${version_history} USING (transaction_date)
GROUP BY transaction_date, n
