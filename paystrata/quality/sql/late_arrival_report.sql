SELECT kafka_timestamp::DATE AS arrival_date,
       CASE
           WHEN delay IS NULL THEN 'unknown'
           WHEN delay < 0 THEN 'future'
           WHEN delay < 60 THEN 'minute'
           WHEN delay < 3600 THEN 'hour'
           WHEN delay < 86400 THEN 'day'
           ELSE 'longer'
       END AS delay_band,
       count(*) AS row_count, count(old_day) AS old_day_rows, count(DISTINCT old_day) AS old_days,
       max(delay) AS max_delay_seconds
FROM (
    SELECT kafka_timestamp, (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 AS delay,
           CASE WHEN event_time::DATE < kafka_timestamp::DATE THEN event_time::DATE END AS old_day
    FROM $stored_swipes
)
GROUP BY arrival_date, delay_band
