-- The steps from each month's and subsidiary's GMV on 2023-03-31 to its GMV now.
WITH purchases AS (
    SELECT date_trunc('month', b.gmv_date)::DATE AS month_before, b.subsidiary AS subsidiary_before,
        date_trunc('month', a.gmv_date)::DATE AS month_after, a.subsidiary AS subsidiary_after,
        coalesce(b.gmv_amount, 0)::DECIMAL(28, 2) AS was, coalesce(a.gmv_amount, 0)::DECIMAL(28, 2) AS now,
        (month_before, subsidiary_before) IS NOT DISTINCT FROM (month_after, subsidiary_after) AS stayed
    FROM ${current_rows} a LEFT JOIN ${rows_at_march_close} b USING (purchase_id)
),
steps AS (
    SELECT month_before AS gmv_month, subsidiary_before AS subsidiary, was AS opening, 0 AS entered, 0 AS moved_in,
        if(stayed, 0, was) AS moved_out, 0 AS revalued, 0 AS closing
    FROM purchases
    UNION ALL
    SELECT month_after, subsidiary_after, 0, if(month_before IS NULL, now, 0),
        if(month_before IS NULL OR stayed, 0, now), 0, if(stayed, now - was, 0), now
    FROM purchases
)
SELECT gmv_month, subsidiary, sum(COLUMNS(* EXCLUDE (gmv_month, subsidiary)))::DECIMAL(28, 2)
FROM steps
WHERE gmv_month IS NOT NULL
GROUP BY gmv_month, subsidiary
