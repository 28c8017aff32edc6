-- Purchase events per UTC hour and status.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', transaction_datetime))) AS hour_start, purchase_status,
    count(*) AS event_count,
    count(*) FILTER (transaction_date > timezone('UTC', transaction_datetime)::DATE) AS late_events,
    max(transaction_date) AS last_ingested
FROM purchase_cdc
GROUP BY ALL
