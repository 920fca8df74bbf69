-- The streamed swipes whose event time is within an hour of their arrival.
SELECT * FROM $streamed_swipes
WHERE event_time BETWEEN kafka_timestamp - INTERVAL 1 HOUR AND kafka_timestamp + INTERVAL 1 HOUR
