-- Each column of the stored history with its type and its nulls.
WITH types AS (
    SELECT column_name, CASE column_type
        WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type)
    END AS data_type
    FROM (DESCRIBE stored_history)
),
nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM stored_history) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
)
SELECT column_name, data_type,
    column_name IN ('purchase_id', 'version_number', 'version_id', 'version_type', 'gmv_amount', 'is_gmv_eligible',
        'subsidiary', 'is_complete', 'version_valid_from_ts', 'batch_id', 'processing_date', 'payload_hash',
        'inserted_at', 'transaction_date') AS required,
    null_rows, null_rows = 0 OR NOT required AS ok
FROM types JOIN nulls USING (column_name)
