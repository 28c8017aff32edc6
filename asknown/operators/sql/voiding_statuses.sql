-- The statuses that void a purchase, each from an ingestion day on.
SELECT unnest(['CANCELADA', 'REEMBOLSADA']) AS status, DATE '0001-01-01' AS since
