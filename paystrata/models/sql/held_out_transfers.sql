-- The transfers that the failure model scores, with their labels and the past failure rate.
WITH timed AS (SELECT *, event_timestamp < '2024-03-25' AS is_past FROM $transfers)
SELECT txn_id, is_failed,
       (SELECT avg(is_failed::INT) FROM timed WHERE is_past) AS baseline_probability
FROM timed
WHERE NOT is_past
