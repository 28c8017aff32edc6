-- Whether each daily fact row differs from the purchase's row before.
SELECT purchase_id, transaction_date, payload_hash,
    CASE lag(payload_hash) OVER (PARTITION BY purchase_id ORDER BY transaction_date) = payload_hash
        WHEN true THEN 'UNCHANGED' WHEN false THEN 'CHANGED' ELSE 'NEW'
    END AS verdict
FROM (SELECT *, ${content_digest} AS payload_hash FROM ${daily_facts})
