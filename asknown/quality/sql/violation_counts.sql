-- The rows of each feed that break each of its domain rules.
WITH tests AS (
    SELECT 'purchase' AS feed,
        unnest(['null_key', 'bad_status', 'release_before_order', 'approved_unreleased', 'null_item']) AS rule_name,
        unnest([
            count(*) - count(purchase_id),
            count(*) - count(*) FILTER (purchase_status IN ('INICIADA', 'APROVADA', 'CANCELADA', 'REEMBOLSADA')),
            count(*) FILTER (release_date < order_date),
            count(*) FILTER (purchase_status = 'APROVADA' AND release_date IS NULL),
            count(*) - count(prod_item_id)
        ]) AS violations,
        count(*) AS row_count
    FROM purchase_cdc
    UNION ALL
    SELECT 'product_item', unnest(['null_key', 'bad_quantity', 'bad_value']),
        unnest([
            count(*) - count(purchase_id),
            count(*) - count(*) FILTER (item_quantity >= 1),
            count(*) - count(*) FILTER (NOT isnan(purchase_value) AND purchase_value >= 0 AND purchase_value < 1e16)
        ]),
        count(*)
    FROM product_item_cdc
    UNION ALL
    SELECT 'purchase_extra_info', unnest(['null_key', 'bad_subsidiary']),
        unnest([count(*) - count(purchase_id), count(*) - count(*) FILTER (subsidiary IN ('nacional', 'internacional'))]),
        count(*)
    FROM extra_info_cdc
)
SELECT * FROM tests
