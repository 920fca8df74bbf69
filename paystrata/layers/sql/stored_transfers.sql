-- The extract's bronze transfers, with times in UTC.
SELECT * REPLACE (timezone('UTC', _ingestion_timestamp) AS _ingestion_timestamp)
FROM upi_transactions
