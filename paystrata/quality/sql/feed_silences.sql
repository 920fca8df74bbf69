WITH times (source, seen_at) AS (
    SELECT 'card_topic', kafka_timestamp FROM cc_swipes
    UNION SELECT 'card_topic', "timestamp" FROM card_messages
    UNION SELECT 'card_ingest', _ingestion_timestamp FROM cc_swipes
    UNION SELECT 'upi_landing', landed_at FROM upi_files WHERE ends_with(file_name, '.json')
)
SELECT source, timezone('UTC', seen_at) AS silent_from,
       timezone('UTC', lead(seen_at) OVER (PARTITION BY source ORDER BY seen_at)) AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM times
QUALIFY silent_seconds > 900
