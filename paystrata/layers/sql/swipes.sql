-- The silver swipes of the extract's bronze table.
WITH swipe_deliveries AS (SELECT *, 1 AS run FROM $stored_swipes)
SELECT * FROM $first_swipes
