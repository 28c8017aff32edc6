-- The versions that the feeds give.
WITH hashed AS (SELECT *, ${content_digest} AS payload_hash FROM ${daily_facts}),
changed AS (
    SELECT * FROM hashed
    QUALIFY payload_hash IS DISTINCT FROM lag(payload_hash) OVER (PARTITION BY purchase_id ORDER BY transaction_date)
),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_date))::INT AS version_number
    FROM changed
),
predecessors AS (FROM numbered)
SELECT * FROM ${explained_versions}
