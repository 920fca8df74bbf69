WITH marked AS (
    SELECT *, coalesce(event_time <= lag(event_time) OVER charge + INTERVAL 120 SECOND, false)
              AS repeats
    FROM $swipes
    WHERE txn_status = 'APPROVED' AND isfinite(amount_usd)
      AND card_token IS NOT NULL AND merchant_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW charge AS (
        PARTITION BY card_token, merchant_id, currency, amount_usd ORDER BY event_time, event_id
    )
)
SELECT own.event_id, arg_max(head.event_id, head.event_time) AS original_event_id,
       own.card_token, own.merchant_id, own.currency, own.amount_usd,
       min(epoch_us(own.event_time) - epoch_us(head.event_time)) / 1e6 AS seconds_after
FROM marked AS own
JOIN marked AS head USING (card_token, merchant_id, amount_usd)
WHERE own.repeats AND NOT head.repeats AND head.event_time <= own.event_time
  AND head.currency IS NOT DISTINCT FROM own.currency
GROUP BY ALL
