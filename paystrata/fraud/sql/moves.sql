-- The transfers that moved money from one account to another at a known time.
SELECT * FROM $transfers
WHERE NOT is_failed AND sender_vpa <> receiver_vpa AND event_timestamp IS NOT NULL
