-- All columns but the model's probability.
WITH reported AS (
    SELECT event_id, timezone('UTC', min(opened_at)) AS reported_at
    FROM card_disputes WHERE reason = 'FRAUD' GROUP BY event_id
)
SELECT event_id, card_token, kafka_timestamp, count(card_token) OVER earlier AS prior_swipes,
       card_token IS NOT NULL AND (min(reported_at) OVER earlier < kafka_timestamp) IS TRUE
           AS card_reported
FROM $swipes LEFT JOIN reported USING (event_id)
WINDOW earlier AS (
    PARTITION BY card_token ORDER BY kafka_timestamp, "partition", "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY kafka_timestamp >= '2024-03-25'
