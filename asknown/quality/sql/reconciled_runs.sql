-- Each day's stored versions beside its logged runs.
WITH entries AS (
    SELECT transaction_date AS batch_date, processing_date, inserted_at FROM stored_history
    UNION ALL BY NAME
    SELECT batch_date, run_id, outcome FROM batch_runs
)
SELECT batch_date, count(inserted_at) AS versions,
    count(*) FILTER (processing_date > batch_date + 1) AS backfilled_versions, max(inserted_at) AS last_written,
    count(run_id) AS runs, count(*) FILTER (outcome = 'OK') AS ok_runs,
    CASE WHEN versions > 0 AND ok_runs = 0 THEN 'UNLOGGED' WHEN ok_runs = 0 THEN 'NOT_LOADED'
        WHEN versions = 0 THEN 'EMPTY' WHEN backfilled_versions > 0 THEN 'BACKFILLED' ELSE 'REGULAR'
    END AS finding
FROM entries
GROUP BY batch_date
