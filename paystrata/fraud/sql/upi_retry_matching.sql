WITH usable AS (
    FROM $transfers
    WHERE event_timestamp IS NOT NULL AND isfinite(amount_inr)
      AND sender_vpa IS NOT NULL AND receiver_vpa IS NOT NULL
)
SELECT own.txn_id, own.sender_vpa, own.receiver_vpa, own.amount_inr,
       retry.txn_id IS NOT NULL AS recovered, retry.txn_id AS retry_txn_id,
       (epoch_us(retry.event_timestamp) - epoch_us(own.event_timestamp)) / 1e6 AS retry_seconds
FROM usable AS own
LEFT JOIN (FROM usable WHERE NOT is_failed) AS retry
    ON retry.sender_vpa = own.sender_vpa
    AND retry.receiver_vpa = own.receiver_vpa
    AND retry.amount_inr = own.amount_inr
    AND retry.event_timestamp > own.event_timestamp
    AND retry.event_timestamp <= own.event_timestamp + INTERVAL 30 MINUTE
WHERE own.is_failed
QUALIFY row_number() OVER (PARTITION BY own.txn_id ORDER BY retry.event_timestamp, retry.txn_id) = 1
