-- Both silver feeds in one shape.
SELECT 'UPI' AS channel, event_timestamp AS event_time, event_timestamp::DATE AS event_date,
       sender_vpa AS payer, 'INR' AS currency, money, is_failed AS unsuccessful,
       _ingestion_timestamp AS ingested_at
FROM $transfers
UNION ALL
SELECT 'CARD', event_time, event_date, card_token, currency, money, txn_status = 'DECLINED',
       _ingestion_timestamp
FROM $swipes
