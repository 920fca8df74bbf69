-- The first valid row of each event in swipe_deliveries, cleaned; money is null unless finite.
SELECT * REPLACE (
           upper(trim(card_type, ' ')) AS card_type,
           upper(trim(pos_entry_mode, ' ')) AS pos_entry_mode
       ),
       $rounded_amount AS amount_usd,
       try_cast(amount_usd AS DECIMAL(18, 2)) AS money,
       coalesce(fraud_score >= 0.75 OR is_declined, false) AS is_fraud_flagged,
       CASE WHEN fraud_score >= 0.9 THEN 'HIGH' WHEN fraud_score >= 0.75 THEN 'MEDIUM' ELSE 'LOW' END
           AS fraud_tier,
       CASE WHEN is_declined THEN 'DECLINED' ELSE 'APPROVED' END AS txn_status
FROM swipe_deliveries
WHERE event_id IS NOT NULL AND amount > 0
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY run, kafka_timestamp, "partition", "offset"
) = 1
