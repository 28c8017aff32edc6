-- The components that had not come seven days after their header.
SELECT purchase_id, component, first_seen, first_seen + 7 AS deadline
FROM ${first_arrivals}
WHERE (arrived_on IS NULL OR arrived_on > deadline) AND deadline < (SELECT max(transaction_date) FROM ${all_events})
