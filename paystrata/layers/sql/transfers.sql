-- The silver transfers of the extract's bronze table.
WITH transfer_deliveries AS (SELECT *, _ingestion_timestamp AS run FROM $stored_transfers)
SELECT * FROM $first_transfers
