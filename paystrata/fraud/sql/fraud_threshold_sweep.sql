SELECT threshold_pct::INT AS threshold_pct,
       count(*) FILTER (fraud_score >= threshold_pct / 100) AS flagged_count,
       count(*) FILTER (fraud_score >= threshold_pct / 100 AND is_fraud) AS caught_count,
       count(*) FILTER (is_fraud) - caught_count AS missed_count,
       caught_count / nullif(flagged_count, 0) AS flag_precision,
       caught_count / nullif(caught_count + missed_count, 0) AS flag_recall
FROM range(5, 100, 5) AS thresholds (threshold_pct)
LEFT JOIN (FROM $labelled_swipes WHERE txn_status = 'APPROVED') ON true
GROUP BY thresholds.threshold_pct
