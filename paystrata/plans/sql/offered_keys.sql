-- Every bronze row of both feeds, with the key that it offers to silver, if it is valid.
SELECT 'UPI' AS channel, batch_date AS day, _ingestion_timestamp,
       CASE WHEN amount >= 1 THEN trim(txn_id, ' ') END AS business_key
FROM $stored_transfers
UNION ALL
SELECT 'CARD', event_date::VARCHAR, _ingestion_timestamp,
       CASE WHEN amount > 0 THEN event_id END
FROM $stored_swipes
