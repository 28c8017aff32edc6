-- The versions that differ once the events ingested on 2023-09-18 are gone.
WITH stored AS ${version_history},
remaining_headers AS (SELECT * FROM purchase_cdc WHERE transaction_date <> DATE '2023-09-18'),
remaining_items AS (SELECT * FROM product_item_cdc WHERE transaction_date <> DATE '2023-09-18'),
remaining_extras AS (SELECT * FROM extra_info_cdc WHERE transaction_date <> DATE '2023-09-18'),
repaired AS (
    WITH purchase_cdc AS (FROM remaining_headers),
    product_item_cdc AS (FROM remaining_items),
    extra_info_cdc AS (FROM remaining_extras)
    SELECT * FROM ${version_history}
),
differing AS (
    SELECT DISTINCT purchase_id, transaction_date
    FROM ((FROM stored EXCEPT FROM repaired) UNION ALL (FROM repaired EXCEPT FROM stored))
)
SELECT purchase_id, transaction_date,
    CASE WHEN a.version_id IS NULL THEN 'REMOVED' WHEN b.version_id IS NULL THEN 'ADDED' ELSE 'CHANGED' END AS outcome,
    b.version_number AS version_before, a.version_number AS version_after,
    b.payload_hash AS hash_before, a.payload_hash AS hash_after
FROM differing
LEFT JOIN stored b USING (purchase_id, transaction_date)
LEFT JOIN repaired a USING (purchase_id, transaction_date)
