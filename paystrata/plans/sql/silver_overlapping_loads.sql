-- All columns but the load that inserted the row, which depends on who wins.
SELECT 'UPI' AS channel, txn_id AS business_key, batch_date AS day, amount_inr AS amount
FROM $transfers
UNION ALL
SELECT 'CARD', event_id, event_date::VARCHAR, amount_usd FROM $swipes
