SELECT event_id, event_time, event_date, card_token, card_type, pos_entry_mode, merchant_id,
       currency, amount_usd, is_fraud_flagged, fraud_tier, txn_status
FROM $streamed_swipes
