-- All columns but the number of the batch.
SELECT "partition", "offset", event_id, event_date, amount, kafka_timestamp FROM $decoded_messages
