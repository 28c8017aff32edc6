-- The volume and restatement warnings of every ingestion day.
WITH days AS (
    SELECT transaction_date AS batch_date, count(*) AS versions,
        count(*) FILTER (version_type = 'RESTATEMENT') AS restatements
    FROM stored_history
    GROUP BY 1
)
SELECT d.batch_date, d.versions, d.restatements, avg(e.versions) AS baseline,
    d.versions * count(*) <= 5 * sum(e.versions) AS volume_ok,
    d.versions < 10 OR d.restatements / d.versions < 0.5 AS restatement_ok
FROM days d JOIN days e ON e.batch_date BETWEEN d.batch_date - 30 AND d.batch_date
GROUP BY d.batch_date, d.versions, d.restatements
