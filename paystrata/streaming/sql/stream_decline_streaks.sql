SELECT event_id, card_token, merchant_id, kafka_timestamp AS alerted_at,
       lag(event_id, 2) OVER card AS first_event_id,
       lag(kafka_timestamp, 2) OVER card AS started_at
FROM $streamed_swipes
WHERE card_token IS NOT NULL
WINDOW card AS (PARTITION BY card_token ORDER BY kafka_timestamp, "partition", "offset")
QUALIFY txn_status = 'DECLINED'
    AND lag(txn_status, 1) OVER card = 'DECLINED'
    AND lag(txn_status, 2) OVER card = 'DECLINED'
    AND lag(txn_status, 3, 'APPROVED') OVER card = 'APPROVED'
