SELECT txn_id, txn_hash, count(*) OVER (PARTITION BY txn_hash) AS ids_sharing
FROM $transfer_hashes
QUALIFY ids_sharing > 1
