-- The silver swipes after loading the bronze table in run 1 and the messages in run 2.
WITH swipe_deliveries AS (
    SELECT *, 1 AS run FROM $stored_swipes
    UNION ALL BY NAME
    SELECT *, 2 AS run FROM $decoded_messages
)
SELECT * FROM $first_swipes
