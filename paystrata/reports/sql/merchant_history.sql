WITH marked AS (
    SELECT *, [merchant_name, mcc, city] IS DISTINCT FROM lag([merchant_name, mcc, city]) OVER (
        PARTITION BY merchant_id ORDER BY event_time, event_id
    ) AS is_change
    FROM $swipes
    WHERE merchant_id || merchant_name || mcc || city IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY merchant_id ORDER BY event_time, event_id)
              AS number
    FROM marked
)
SELECT merchant_id, number::INT AS version, merchant_name, mcc, city,
       min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY merchant_id ORDER BY number) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS swipe_count
FROM numbered
GROUP BY merchant_id, number, merchant_name, mcc, city
