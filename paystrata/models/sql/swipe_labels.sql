-- Every swipe in order, with whether it was reported as fraud.
SELECT event_id, is_fraud FROM $labelled_swipes ORDER BY event_id
