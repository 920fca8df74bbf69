-- The figures by which cards are put into segments.
SELECT card_token, count(*) AS txn_count,
       count(*) FILTER (pos_entry_mode = 'ECOMMERCE') / txn_count AS online_share,
       count(*) FILTER (txn_status = 'DECLINED') / txn_count AS decline_share,
       count(*) FILTER (fraud_tier <> 'LOW') / txn_count AS risky_share
FROM $swipes
WHERE card_token IS NOT NULL
GROUP BY card_token
