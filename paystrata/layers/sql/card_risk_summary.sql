-- The daily risk summary of the swipes in silver_cards.
SELECT event_date, card_type, fraud_tier, currency,
       count(*) AS txn_count,
       count(*) FILTER (txn_status = 'DECLINED') AS declined_count,
       count(*) FILTER (is_fraud_flagged) AS flagged_count,
       coalesce(sum(money), 0)::DOUBLE AS total_amount,
       coalesce(sum(money) FILTER (is_fraud_flagged), 0)::DOUBLE AS flagged_amount
FROM silver_cards
GROUP BY ALL
