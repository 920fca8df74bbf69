SELECT "partition", "offset", event_id, event_time, event_date, amount, kafka_timestamp,
       if(kafka_timestamp < TIMESTAMP '2024-04-04', 1, 3) AS ingested_in_run
FROM $decoded_messages
