-- The extract's bronze swipes, with times in UTC.
SELECT * REPLACE (
    timezone('UTC', event_time) AS event_time,
    timezone('UTC', kafka_timestamp) AS kafka_timestamp,
    timezone('UTC', _ingestion_timestamp) AS _ingestion_timestamp
)
FROM cc_swipes
