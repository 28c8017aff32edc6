-- What the invariant suite reports if the load is right: only events stamped in the future can offend.
WITH figures AS (
    SELECT count(*) AS n, count(DISTINCT purchase_id) AS purchases,
        count(*) FILTER (transaction_date < timezone('UTC', version_valid_from_ts)::DATE) AS premature,
        count(*) FILTER (transaction_date <= DATE '2023-03-31') AS early,
        count(*) FILTER (transaction_date <= DATE '2023-12-31') AS later
    FROM ${version_history}
)
SELECT unnest(['unique_grain', 'no_gaps', 'not_before_source', 'snapshot_prefix', 'reprocess_unchanged',
        'replay_deterministic']) AS check_name,
    unnest([n, purchases, n, early, n, n]) AS examined,
    unnest([0, 0, premature, 0, 0, 0]) AS violations,
    unnest([true, true, premature = 0, later > early, true, true]) AS ok
FROM figures
