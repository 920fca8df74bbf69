WITH outcomes AS (
    SELECT trim(txn_id, ' ') AS id, upper(trim(status, ' ')) AS settled_status,
           _ingestion_timestamp AS settled_at
    FROM $stored_transfers
    WHERE amount >= 1 AND settled_status IN ('SUCCESS', 'FAILED', 'REVERSED')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY settled_at, settled_status) = 1
)
SELECT txn_id, sender_bank, amount_inr, _ingestion_timestamp AS pending_since,
       settled_status, settled_at,
       (epoch_us(settled_at) - epoch_us(_ingestion_timestamp)) / 1e6 AS waited_seconds
FROM $transfers
LEFT JOIN outcomes ON id = txn_id
WHERE status = 'PENDING'
