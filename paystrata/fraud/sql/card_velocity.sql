WITH timed AS (FROM $swipes WHERE card_token IS NOT NULL AND event_time IS NOT NULL),
pairs AS (
    SELECT own.event_id, own.card_token, own.event_time, past.merchant_id, past.txn_status,
           CASE WHEN past.currency IS NOT DISTINCT FROM own.currency THEN past.money END AS money,
           (epoch_us(own.event_time) - epoch_us(past.event_time)) / 1e6 AS gap
    FROM timed AS own
    LEFT JOIN timed AS past ON past.card_token = own.card_token AND past.event_time < own.event_time
)
SELECT event_id, card_token, event_time,
       count(*) FILTER (gap <= 600) AS swipes_10m,
       count(*) FILTER (gap <= 86400) AS swipes_24h,
       count(*) FILTER (gap <= 86400 AND txn_status = 'DECLINED') AS declines_24h,
       count(DISTINCT merchant_id) FILTER (gap <= 86400) AS merchants_24h,
       coalesce(sum(money) FILTER (gap <= 86400), 0)::DOUBLE AS amount_24h,
       min(gap) AS seconds_since_previous
FROM pairs
GROUP BY ALL
