WITH bronze (channel, day, has_key, has_amount) AS (
    SELECT 'UPI', batch_date, txn_id IS NOT NULL, coalesce(amount >= 1, false) FROM upi_transactions
    UNION ALL
    SELECT 'CARD', event_date::VARCHAR, event_id IS NOT NULL, coalesce(amount > 0, false)
    FROM cc_swipes
), silver (channel, day, is_silver) AS (
    SELECT 'UPI', batch_date, true FROM $transfers
    UNION ALL
    SELECT 'CARD', event_date::VARCHAR, true FROM $swipes
)
SELECT channel, day, count(has_key) AS bronze_rows,
       count(*) FILTER (NOT has_key) AS missing_key_rows,
       count(*) FILTER (has_key AND NOT has_amount) AS bad_amount_rows,
       count(*) FILTER (has_key AND has_amount) - count(is_silver) AS duplicate_rows,
       count(is_silver) AS silver_rows
FROM (FROM bronze UNION ALL BY NAME FROM silver)
GROUP BY channel, day
