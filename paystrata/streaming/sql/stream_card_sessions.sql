WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER card + INTERVAL 30 MINUTE, true) AS opens
    FROM $timely_swipes
    WHERE card_token IS NOT NULL
    WINDOW card AS (PARTITION BY card_token ORDER BY event_time)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY card_token ORDER BY event_time) AS number
    FROM marked
)
SELECT card_token, min(event_time) AS first_swipe_at, max(event_time) AS last_swipe_at,
       count(*) AS txn_count, count(DISTINCT merchant_id) AS merchant_count,
       count(*) FILTER (txn_status = 'DECLINED') AS declined_count,
       count(*) FILTER (is_fraud_flagged) AS flagged_count
FROM numbered
GROUP BY card_token, number
