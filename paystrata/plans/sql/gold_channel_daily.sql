SELECT event_date, channel, currency,
       count(*) AS txn_count,
       count(*) FILTER (unsuccessful) AS unsuccessful_count,
       coalesce(sum(money), 0)::DOUBLE AS total_amount
FROM $payments
GROUP BY ALL
