WITH moved AS (
    SELECT sender_bank, receiver_bank, event_timestamp::DATE AS event_date,
           coalesce(money, 0) AS money
    FROM $transfers
    WHERE NOT is_failed AND event_timestamp IS NOT NULL AND sender_bank <> receiver_bank
), legs (bank, event_date, sent, received) AS (
    SELECT sender_bank, event_date, money, 0 FROM moved
    UNION ALL
    SELECT receiver_bank, event_date, 0, money FROM moved
)
SELECT bank, event_date, sum(sent)::DOUBLE AS sent_amount,
       sum(received)::DOUBLE AS received_amount, sum(received - sent)::DOUBLE AS net_amount,
       (sum(sum(received - sent)) OVER (PARTITION BY bank ORDER BY event_date))::DOUBLE
           AS running_net
FROM legs
GROUP BY bank, event_date
