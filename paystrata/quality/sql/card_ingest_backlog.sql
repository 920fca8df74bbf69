WITH periods AS (
    SELECT "partition", unnest(generate_series(
               time_bucket(INTERVAL 15 MINUTE, min(least(kafka_timestamp, _ingestion_timestamp))),
               max(greatest(kafka_timestamp, _ingestion_timestamp)),
               INTERVAL 15 MINUTE)) AS period_start
    FROM $stored_swipes
    GROUP BY "partition"
), bounded AS (
    SELECT *, period_start + INTERVAL 15 MINUTE AS period_end FROM periods
)
SELECT "partition", period_start,
       count(*) FILTER (kafka_timestamp >= period_start AND kafka_timestamp < period_end)
           AS arrived_count,
       count(*) FILTER (_ingestion_timestamp >= period_start AND _ingestion_timestamp < period_end)
           AS ingested_count,
       count(*) FILTER (kafka_timestamp < period_end)
           - count(*) FILTER (_ingestion_timestamp < period_end) AS backlog,
       max(epoch_us(_ingestion_timestamp) - epoch_us(kafka_timestamp))
           FILTER (_ingestion_timestamp >= period_start AND _ingestion_timestamp < period_end)
           / 1e6 AS max_wait_seconds
FROM bounded
JOIN $stored_swipes USING ("partition")
GROUP BY "partition", period_start
HAVING arrived_count > 0 OR ingested_count > 0 OR backlog > 0
