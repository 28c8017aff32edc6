-- Extra-info events with their rank from oldest to newest.
SELECT *, row_number() OVER (
    ORDER BY transaction_datetime, transaction_date, purchase_partition NULLS FIRST, subsidiary NULLS FIRST
) AS recency
FROM extra_info_cdc
