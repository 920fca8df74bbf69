-- The counts that the calibration is fitted to.
SELECT round(fraud_score::VARCHAR::DECIMAL(30, 25) * 1000)::INT AS score_milli,
       count(*) AS swipe_count, count(*) FILTER (is_fraud) AS fraud_count
FROM $labelled_swipes
WHERE txn_status = 'APPROVED' AND fraud_score BETWEEN 0 AND 1
GROUP BY ALL
