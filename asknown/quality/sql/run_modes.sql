-- Whether each logged run extended or rebuilt the state.
SELECT *, if(batch_date <= watermark, 'REBUILD', 'INCREMENTAL') AS run_mode,
    if(batch_date > watermark, batch_date - watermark - 1, 0)::INT AS skipped_days
FROM (
    SELECT r.run_id, r.batch_date, arg_max(e.batch_date, e.run_id) AS watermark, max(e.batch_date) AS high_water
    FROM batch_runs r LEFT JOIN batch_runs e ON e.run_id < r.run_id AND e.outcome = 'OK'
    GROUP BY r.run_id, r.batch_date
)
