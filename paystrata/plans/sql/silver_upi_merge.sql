WITH transfer_deliveries AS (
    SELECT *, 1 AS loaded_in_run, _ingestion_timestamp AS run FROM $stored_transfers
    UNION ALL BY NAME
    SELECT *, 2 AS loaded_in_run, TIMESTAMP 'infinity' AS run FROM $landed_records
)
SELECT txn_id, status, sender_bank, batch_date, amount_inr, event_timestamp, is_failed,
       is_large_txn, loaded_in_run
FROM $first_transfers
