-- Current GMV, unfiltered and over the counted purchases.
SELECT count(*) AS purchases, coalesce(sum(gmv_amount), 0)::DECIMAL(28, 2) AS gmv,
    count(*) FILTER (counted) AS eligible_purchases,
    coalesce(sum(gmv_amount) FILTER (counted), 0)::DECIMAL(28, 2) AS eligible_gmv
FROM (SELECT gmv_amount, is_gmv_eligible AND gmv_date IS NOT NULL AS counted FROM ${current_rows})
