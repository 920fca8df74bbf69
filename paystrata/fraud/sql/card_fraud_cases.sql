WITH RECURSIVE alerts AS (
    SELECT event_id, card_token, event_time, rule
    FROM (
        SELECT event_id, 'amount' AS rule FROM $card_amount_outliers
        UNION ALL SELECT event_id, 'country' FROM $card_country_hops
        UNION ALL SELECT event_id, 'score' FROM $swipes WHERE fraud_tier <> 'LOW'
        UNION ALL SELECT event_id, 'velocity' FROM $card_velocity WHERE swipes_10m >= 3
    )
    JOIN $swipes USING (event_id)
    WHERE card_token IS NOT NULL AND event_time IS NOT NULL
), openings AS (
    SELECT card_token, min(event_time) AS opened_at FROM alerts GROUP BY card_token
    UNION ALL
    SELECT card_token, min(event_time)
    FROM openings JOIN alerts USING (card_token)
    WHERE event_time > opened_at + INTERVAL 24 HOUR
    GROUP BY card_token
), cases AS (
    SELECT first(event_id ORDER BY event_time, event_id) AS case_id, card_token, opened_at,
           count(DISTINCT event_id) AS swipe_count, count(DISTINCT rule) AS rule_count,
           string_agg(DISTINCT rule, ',' ORDER BY rule) AS rules,
           bool_or((event_id IN (SELECT event_id FROM card_disputes WHERE reason = 'FRAUD')) IS TRUE)
               AS confirmed
    FROM openings JOIN alerts USING (card_token)
    WHERE event_time BETWEEN opened_at AND opened_at + INTERVAL 24 HOUR
    GROUP BY card_token, opened_at
)
SELECT * EXCLUDE (rule_count), row_number() OVER (
    PARTITION BY opened_at::DATE ORDER BY rule_count DESC, swipe_count DESC, case_id
) AS queue_position
FROM cases
