SELECT sender_bank, receiver_bank,
       sender.bank_name AS sender_name, receiver.bank_name AS receiver_name,
       count(*) AS txn_count, count(*) FILTER (is_failed) AS failed_count,
       failed_count / txn_count AS failure_rate,
       coalesce(sum(money) FILTER (NOT is_failed), 0)::DOUBLE AS moved_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY sender_bank) AS sender_share
FROM $transfers
LEFT JOIN banks AS sender ON sender_bank = sender.bank_code
LEFT JOIN banks AS receiver ON receiver_bank = receiver.bank_code
GROUP BY sender_bank, receiver_bank, sender_name, receiver_name
