-- Daily GMV by subsidiary as known on 2023-03-31.
SELECT * FROM ${daily_gmv current_rows=rows_at_march_close}
ORDER BY date, subsidiary NULLS FIRST
