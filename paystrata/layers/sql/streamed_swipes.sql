-- The silver swipes of the extract's messages.
WITH swipe_deliveries AS (SELECT *, 1 AS run FROM $decoded_messages)
SELECT * FROM $first_swipes
