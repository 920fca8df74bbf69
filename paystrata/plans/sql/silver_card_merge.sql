SELECT event_id, event_date, amount_usd, fraud_score,
       is_fraud_flagged OR is_lowered AS is_fraud_flagged,
       if(fraud_tier = 'LOW' AND is_lowered, 'MEDIUM', fraud_tier) AS fraud_tier,
       txn_status, run AS loaded_in_run
FROM (SELECT *, coalesce(run = 2 AND fraud_score >= 0.6, false) AS is_lowered FROM $merged_swipes)
