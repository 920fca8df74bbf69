WITH moves AS $moves,
left_again AS (
    SELECT own.txn_id, own.sender_vpa, own.receiver_vpa,
           own.event_timestamp + INTERVAL 24 HOUR AS deadline,
           onward.receiver_vpa AS holder, onward.event_timestamp AS held_since
    FROM moves AS own
    JOIN moves AS onward
        ON onward.sender_vpa = own.receiver_vpa AND onward.event_timestamp > own.event_timestamp
    WHERE own.is_large_txn AND held_since <= deadline
), trips AS (
    SELECT txn_id, sender_vpa, receiver_vpa, true AS is_direct, held_since AS ended_at
    FROM left_again
    WHERE holder = sender_vpa
    UNION ALL
    SELECT own.txn_id, own.sender_vpa, own.receiver_vpa, false, back.event_timestamp
    FROM left_again AS own
    JOIN moves AS back ON back.sender_vpa = holder AND back.receiver_vpa = own.sender_vpa
    WHERE back.event_timestamp > held_since AND back.event_timestamp <= deadline
)
SELECT txn_id, sender_vpa, receiver_vpa, count(*) FILTER (is_direct) AS direct_trips,
       count(*) FILTER (NOT is_direct) AS indirect_trips, min(ended_at) AS first_return_at
FROM trips
GROUP BY ALL
