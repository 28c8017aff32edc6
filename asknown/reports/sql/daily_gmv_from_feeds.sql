-- Current daily GMV by subsidiary, from the feeds.
SELECT * FROM ${daily_gmv current_rows=current_rows_from_feeds}
ORDER BY date, subsidiary
