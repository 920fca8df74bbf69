WITH RECURSIVE moves AS MATERIALIZED $moves,
trails AS (
    SELECT txn_id, sender_vpa, receiver_vpa, event_timestamp, 0 AS hops, txn_id AS origin_txn_id
    FROM moves
    WHERE is_large_txn
    UNION ALL
    SELECT onward.txn_id, onward.sender_vpa, onward.receiver_vpa, onward.event_timestamp,
           hops + 1, min(origin_txn_id)
    FROM trails
    JOIN moves AS onward
        ON onward.sender_vpa = trails.receiver_vpa
        AND onward.event_timestamp > trails.event_timestamp
        AND onward.event_timestamp <= trails.event_timestamp + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT * FROM trails QUALIFY hops = min(hops) OVER (PARTITION BY txn_id)
