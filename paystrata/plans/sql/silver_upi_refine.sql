-- All columns but the time of the run.
SELECT txn_id, status, category, sender_bank, receiver_bank, batch_date, sender_vpa, receiver_vpa,
       device_id, note, _ingestion_timestamp, 'silver' AS _layer, _pipeline, amount_inr,
       event_timestamp, is_failed, is_large_txn, txn_hash
FROM $transfer_hashes
