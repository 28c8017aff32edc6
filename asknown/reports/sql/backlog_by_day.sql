-- What was incomplete as of each ingestion day.
WITH cutoffs AS (SELECT DISTINCT transaction_date AS as_of FROM stored_history)
SELECT as_of, count(*) AS purchases,
    count(*) FILTER (list_contains(missing_components, 'product_item')) AS missing_item,
    count(*) FILTER (list_contains(missing_components, 'purchase_extra_info')) AS missing_extra_info,
    count(*) FILTER (subsidiary = 'UNKNOWN') AS unknown_purchases,
    coalesce(sum(gmv_amount) FILTER (subsidiary = 'UNKNOWN'), 0)::DECIMAL(28, 2) AS unknown_gmv
FROM ${rows_at_cutoffs}
GROUP BY as_of
