WITH first_loads AS (
    SELECT * EXCLUDE (_ingestion_timestamp), min(_ingestion_timestamp) AS _ingestion_timestamp
    FROM $stored_transfers
    WHERE txn_id IS NOT NULL AND amount >= 1
    GROUP BY ALL
), transfer_deliveries AS (
    SELECT *, -epoch_us(_ingestion_timestamp) AS run,
           min(_ingestion_timestamp) OVER (PARTITION BY trim(txn_id, ' ')) AS first_ingested_at
    FROM first_loads
)
SELECT txn_id, status, amount_inr, is_failed, is_large_txn, batch_date, _ingestion_timestamp,
       first_ingested_at
FROM $first_transfers
