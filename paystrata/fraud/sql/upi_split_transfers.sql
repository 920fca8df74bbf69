SELECT txn_id, sender_vpa, receiver_vpa, event_timestamp,
       count(*) OVER past_day AS window_count,
       (sum(money) OVER past_day)::DOUBLE AS window_amount,
       min(event_timestamp) OVER past_day AS window_first_at
FROM $moves
WHERE NOT is_large_txn
WINDOW past_day AS (
    PARTITION BY sender_vpa, receiver_vpa ORDER BY event_timestamp
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW
)
QUALIFY window_count >= 3 AND window_amount > 10000
