SELECT merchant_id,
       first(merchant_name ORDER BY event_time DESC NULLS LAST, event_id DESC)
           FILTER (merchant_name IS NOT NULL) AS merchant_name,
       count(*) AS txn_count,
       count(DISTINCT card_token) AS card_count,
       count(DISTINCT terminal_id) AS terminal_count,
       count(*) FILTER (txn_status = 'DECLINED') / count(*) AS decline_rate,
       count(*) FILTER (is_fraud_flagged) / count(*) AS flagged_rate,
       count(*) FILTER (fraud_tier = 'HIGH') AS high_risk_count,
       count(*) FILTER (is_disputed) AS disputed_count,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM $labelled_swipes
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
