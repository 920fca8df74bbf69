WITH deliveries (channel, business_key, rounded, outcome) AS (
    SELECT 'UPI', trim(txn_id, ' '), $rounded_amount, upper(trim(status, ' '))
    FROM upi_transactions
    WHERE txn_id IS NOT NULL AND amount >= 1
    UNION ALL
    SELECT 'CARD', event_id, $rounded_amount, if(is_declined, 'DECLINED', 'APPROVED')
    FROM cc_swipes
    WHERE event_id IS NOT NULL AND amount > 0
)
SELECT channel, business_key, count(*) AS deliveries, count(DISTINCT rounded) AS amount_versions,
       count(DISTINCT [outcome]) AS outcome_versions,
       min(rounded) AS min_amount, max(rounded) AS max_amount
FROM deliveries
GROUP BY channel, business_key
HAVING amount_versions > 1 OR outcome_versions > 1
