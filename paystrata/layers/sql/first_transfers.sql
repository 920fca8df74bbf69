-- The valid row of each transfer in transfer_deliveries with the least run, cleaned.
SELECT * REPLACE (
           trim(txn_id, ' ') AS txn_id,
           upper(trim(status, ' ')) AS status,
           upper(trim(category, ' ')) AS category,
           upper(trim(sender_bank, ' ')) AS sender_bank,
           upper(trim(receiver_bank, ' ')) AS receiver_bank
       ),
       $rounded_amount AS amount_inr,
       try_cast(amount_inr AS DECIMAL(18, 2)) AS money,
       upper(trim(status, ' ')) IS NOT DISTINCT FROM 'FAILED' AS is_failed,
       amount_inr > 10000 AS is_large_txn
FROM (
    SELECT *, $parsed_time AS event_timestamp
    FROM (SELECT *, "timestamp" AS time_text FROM transfer_deliveries)
    WHERE txn_id IS NOT NULL AND amount >= 1
    QUALIFY row_number() OVER (
        PARTITION BY trim(txn_id, ' ')
        ORDER BY run, event_timestamp, txn_id, amount, status, category, sender_bank,
                 receiver_bank, "timestamp", batch_date, sender_vpa, receiver_vpa, device_id, note
    ) = 1
)
