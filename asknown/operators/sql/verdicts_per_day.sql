-- The fact rows of each ingestion day, counted by verdict.
SELECT transaction_date, count(*) AS candidates,
    count(*) FILTER (verdict = 'NEW') AS new_purchases,
    count(*) FILTER (verdict = 'CHANGED') AS changed,
    count(*) FILTER (verdict = 'UNCHANGED') AS unchanged,
    unchanged / candidates AS unchanged_share
FROM ${change_verdicts}
GROUP BY transaction_date
