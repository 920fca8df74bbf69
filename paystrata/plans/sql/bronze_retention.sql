WITH swipe_deliveries AS (
    SELECT *, _ingestion_timestamp >= '2024-03-15' AS run FROM $stored_swipes
), silver AS (
    SELECT 'UPI' AS channel, batch_date AS day FROM $transfers
    UNION ALL
    SELECT 'CARD', event_date::VARCHAR FROM $first_swipes
), judged AS (
    SELECT *, _ingestion_timestamp < '2024-03-18' AS expired,
           business_key IS NOT NULL AND '2024-03-15' <=
               min(_ingestion_timestamp) OVER (PARTITION BY channel, business_key) AS unloaded
    FROM $offered_keys
)
SELECT channel, day, count(*) AS rows_before,
       count(*) FILTER (expired AND NOT unloaded) AS rows_archived,
       count(*) FILTER (expired AND unloaded) AS rows_held,
       rows_before - rows_archived AS rows_after,
       (SELECT count(*) FROM silver
        WHERE silver.channel = judged.channel AND silver.day IS NOT DISTINCT FROM judged.day)
           AS silver_rows
FROM judged
GROUP BY channel, day
