SELECT event_date, fraud_tier, currency,
       count(*) AS txn_count,
       count(*) FILTER (is_fraud_flagged) AS flagged_count,
       coalesce(sum(money), 0)::DOUBLE AS total_amount,
       coalesce(sum(money) FILTER (is_fraud_flagged), 0)::DOUBLE AS flagged_amount
FROM $streamed_swipes
GROUP BY ALL
