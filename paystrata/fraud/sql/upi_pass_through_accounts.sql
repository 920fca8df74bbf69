-- An account's balance is followed through the day in cents, and never falls below zero.
WITH flows AS (
    SELECT receiver_vpa AS account, event_timestamp, sender_vpa AS other, money FROM $moves
    UNION ALL
    SELECT sender_vpa, event_timestamp, receiver_vpa, -money FROM $moves
), days AS (
    SELECT account, event_timestamp::DATE AS event_date,
           count(DISTINCT other) FILTER (money > 0) AS payer_count,
           count(DISTINCT other) FILTER (money < 0) AS payee_count,
           sum(money) FILTER (money > 0) AS received, -sum(money) FILTER (money < 0) AS sent,
           list((100 * money)::BIGINT ORDER BY event_timestamp, money) AS cents
    FROM flows
    WHERE money IS NOT NULL
    GROUP BY ALL
), settled AS (
    SELECT *, received - 0.01 * list_reduce([0] || cents, lambda held, n: greatest(held + n, 0))
              AS forwarded
    FROM days
)
SELECT account, event_date, payer_count, payee_count,
       received::DOUBLE AS received_amount, sent::DOUBLE AS sent_amount,
       forwarded::DOUBLE / received::DOUBLE AS forwarded_share
FROM settled
WHERE received > 10000 AND 100 * forwarded >= 90 * received AND 100 * sent <= 110 * received
