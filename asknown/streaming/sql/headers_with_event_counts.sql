-- Each purchase's newest event and its number of events.
SELECT *
FROM ${newest_headers}
JOIN (SELECT purchase_id, count(*) AS events_seen FROM purchase_cdc GROUP BY 1) USING (purchase_id)
