-- The daily summary of the transfers in silver_upi.
SELECT batch_date, sender_bank, category,
       count(*) AS txn_count,
       count(*) FILTER (is_failed) AS failed_count,
       count(*) FILTER (is_large_txn) AS large_count,
       coalesce(sum(money), 0)::DOUBLE AS total_amount,
       failed_count / txn_count AS failure_rate
FROM silver_upi
GROUP BY batch_date, sender_bank, category
