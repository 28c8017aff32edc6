-- The voiding statuses once the lower-case spelling has been added after the March close.
SELECT * FROM (
    VALUES ('CANCELADA', DATE '0001-01-01'), ('REEMBOLSADA', DATE '0001-01-01'), ('cancelada', DATE '2023-04-01')
) statuses(status, since)
