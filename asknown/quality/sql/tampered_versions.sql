-- The derived columns of stored versions that don't follow from their values.
WITH judged AS (
    SELECT purchase_id, transaction_date, version_number,
        version_id <> sha256(purchase_id || '|' || version_number) AS VERSION_ID,
        payload_hash <> ${content_digest} AS PAYLOAD_HASH,
        gmv_date IS DISTINCT FROM release_date AS GMV_DATE,
        gmv_amount IS DISTINCT FROM if(is_gmv_eligible, coalesce(purchase_gross_value, 0), 0) AS GMV_AMOUNT,
        version_type <> CASE
            WHEN row_number() OVER versions = 1 THEN 'INITIAL'
            WHEN coalesce(len(missing_components), 0) < len(lag(missing_components) OVER versions) THEN 'LATE_ARRIVAL'
            ELSE 'RESTATEMENT'
        END AS VERSION_TYPE
    FROM stored_history
    WINDOW versions AS (PARTITION BY purchase_id ORDER BY version_number, transaction_date)
)
SELECT purchase_id, transaction_date, fault, version_number
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (purchase_id, transaction_date, version_number)) INTO NAME fault VALUE found)
WHERE found
