-- What became of each producer's orders, by order month.
SELECT producer_id, date_trunc('month', order_date)::DATE AS order_month, count(*) AS purchases,
    count(release_date) AS released,
    count(*) FILTER (release_date - order_date BETWEEN 0 AND 7) AS released_in_7d,
    count(*) FILTER (purchase_status IN ('CANCELADA', 'REEMBOLSADA') AND release_date IS NULL) AS abandoned,
    count(release_date) FILTER (purchase_status IN ('CANCELADA', 'REEMBOLSADA')) AS reversed,
    reversed / nullif(released, 0) AS reversal_rate
FROM ${newest_headers}
GROUP BY 1, 2
