SELECT event_id, event_date, fraud_score, is_fraud_flagged OR changed AS is_fraud_flagged,
       if(changed, 'MEDIUM', fraud_tier) AS fraud_tier, changed
FROM (
    SELECT *, coalesce(
        event_date BETWEEN '2024-03-11' AND '2024-03-17'
        AND fraud_score >= 0.6 AND fraud_score < 0.75, false
    ) AS changed
    FROM $swipes
)
