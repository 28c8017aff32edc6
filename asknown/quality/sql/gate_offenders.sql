-- The blocking checks that each purchase fails for the batch of 2023-12-31.
WITH faults AS (
    SELECT purchase_id, count(*) AS stored_rows,
        count(*) - count(DISTINCT version_number) AS unique_grain,
        (max(version_number) <> count(*))::BIGINT AS no_gaps,
        count(*) FILTER (transaction_date < timezone('UTC', version_valid_from_ts)::DATE) AS not_before_source,
        count(*) FILTER (coalesce(gmv_amount, -1) < 0) AS valid_amount,
        count(*) FILTER (is_gmv_eligible = false AND gmv_amount <> 0) AS ineligible_zero,
        count(*) FILTER (is_gmv_eligible AND release_date IS NULL) AS eligible_released,
        count(*) - count(subsidiary) AS subsidiary_present,
        count(*) FILTER (transaction_date > DATE '2023-12-31') AS no_future
    FROM stored_history
    GROUP BY purchase_id
)
SELECT purchase_id, check_name, observed, stored_rows
FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE (purchase_id, stored_rows)) INTO NAME check_name VALUE observed)
WHERE observed > 0
