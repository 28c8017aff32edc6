-- GMV metrics for every subset of month, subsidiary and producer.
SELECT grouping(gmv_month, subsidiary, producer_id)::INT AS grain, gmv_month, subsidiary, producer_id,
    coalesce(sum(gmv_amount), 0)::DECIMAL(28, 2) AS gmv, coalesce(sum(item_quantity), 0)::BIGINT AS units,
    count(*) AS purchases, count(DISTINCT buyer_id) AS buyers, avg(coalesce(gmv_amount, 0))::DOUBLE AS average_ticket
FROM (SELECT *, date_trunc('month', gmv_date)::DATE AS gmv_month FROM ${current_rows})
WHERE is_gmv_eligible AND gmv_date IS NOT NULL
GROUP BY CUBE (gmv_month, subsidiary, producer_id)
HAVING count(*) > 0
