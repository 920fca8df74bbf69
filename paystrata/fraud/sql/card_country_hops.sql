SELECT event_id, card_token, event_time, country,
       lag(event_id) OVER card AS previous_event_id, lag(country) OVER card AS previous_country,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER card)) / 1e6 AS gap_seconds
FROM $swipes
WHERE pos_entry_mode IN ('CHIP', 'CONTACTLESS', 'SWIPE')
  AND card_token IS NOT NULL AND event_time IS NOT NULL AND country IS NOT NULL
WINDOW card AS (PARTITION BY card_token ORDER BY event_time, event_id)
QUALIFY previous_country <> country AND gap_seconds <= 3600
