SELECT merchant_id,
       count(DISTINCT card_token) FILTER (
           event_time < first_fraud AND event_time >= first_fraud - INTERVAL 168 HOUR
       ) AS exposed_cards,
       count(DISTINCT card_token) AS all_cards, exposed_cards / all_cards AS exposed_share
FROM (
    SELECT *, min(event_time) FILTER (is_fraud) OVER (PARTITION BY card_token) AS first_fraud
    FROM $labelled_swipes
    WHERE card_token IS NOT NULL AND event_time IS NOT NULL
)
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
HAVING exposed_cards >= 2
