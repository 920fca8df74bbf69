-- The weighted links along which rank flows.
SELECT sender_vpa, receiver_vpa, sum(money) AS sent
FROM $transfers
WHERE NOT is_failed AND sender_vpa <> receiver_vpa AND money IS NOT NULL
GROUP BY ALL
