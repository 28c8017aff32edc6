-- Total GMV and total bookings at each month end, and their changes, for the months in which either moved.
WITH entries AS (SELECT DISTINCT * FROM finance_ledger),
cutoffs AS (
    SELECT last_day(known_from) AS as_of FROM ${validity_intervals}
    UNION
    SELECT last_day(posted_on) FROM entries
),
known AS (SELECT as_of, sum(gmv_amount) AS gmv FROM ${rows_at_cutoffs} GROUP BY as_of),
totals AS (
    SELECT as_of, coalesce(gmv, 0) AS gmv,
        (SELECT coalesce(sum(amount), 0) FROM entries WHERE posted_on <= as_of) AS posted
    FROM cutoffs LEFT JOIN known USING (as_of)
)
SELECT date_trunc('month', as_of)::DATE AS month,
    (gmv - lag(gmv, 1, 0) OVER (ORDER BY as_of))::DECIMAL(28, 2) AS recognised,
    (posted - lag(posted, 1, 0) OVER (ORDER BY as_of))::DECIMAL(28, 2) AS booked,
    (recognised - booked)::DECIMAL(28, 2) AS difference,
    (gmv - posted)::DECIMAL(28, 2) AS open_balance
FROM totals
