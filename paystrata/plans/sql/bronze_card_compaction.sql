-- All columns but the numbers of files.
SELECT event_date, count(*) AS row_count, count(*) AS message_count,
       count(*) FILTER (kafka_timestamp < TIMESTAMP '2024-04-04') AS compacted_rows
FROM $decoded_messages
GROUP BY event_date
