SELECT event_id, event_time, event_date, sha256('sample-salt:' || card_token) AS card_key,
       card_type, merchant_id, mcc, country, currency, amount_usd, fraud_tier, is_fraud_flagged,
       txn_status
FROM $swipes
