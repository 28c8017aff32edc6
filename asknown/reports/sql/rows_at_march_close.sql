-- Each purchase's stored row as of 2023-03-31.
WITH cutoffs AS (SELECT DATE '2023-03-31' AS as_of)
SELECT * FROM ${rows_at_cutoffs}
