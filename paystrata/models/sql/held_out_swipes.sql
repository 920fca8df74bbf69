-- The swipes that the fraud model scores, with their labels.
SELECT event_id, is_fraud FROM $labelled_swipes
WHERE txn_status = 'APPROVED' AND event_time >= '2024-03-25'
