-- The twelve checks of the gate for the batch of 2023-12-31.
WITH blocking AS (
    SELECT unnest(['unique_grain', 'no_gaps', 'not_before_source', 'valid_amount', 'ineligible_zero',
        'eligible_released', 'subsidiary_present', 'no_future']) AS check_name
),
counts AS (
    SELECT check_name, 'BLOCKING' AS severity, coalesce(sum(observed), 0)::BIGINT AS observed
    FROM blocking LEFT JOIN ${gate_offenders} USING (check_name)
    GROUP BY check_name
    UNION ALL
    SELECT 'complete_valued', 'WARNING', count(*) FROM stored_history WHERE is_complete AND purchase_gross_value IS NULL
    UNION ALL
    SELECT 'unknown_sla', 'WARNING', count(*) FROM ${unknown_subsidiaries}
),
batch AS (SELECT * FROM (SELECT DATE '2023-12-31' AS batch_date) LEFT JOIN ${batch_warnings} USING (batch_date))
SELECT *, observed = 0 AS ok FROM counts
UNION ALL
SELECT 'batch_volume', 'WARNING', coalesce(versions, 0), coalesce(volume_ok, true) FROM batch
UNION ALL
SELECT 'restatement_rate', 'WARNING', coalesce(restatements, 0), coalesce(restatement_ok, true) FROM batch
