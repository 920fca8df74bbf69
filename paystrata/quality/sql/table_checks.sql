WITH silver_upi AS $transfers, silver_cards AS $swipes, gold AS $upi_daily_summary,
counts (table_name, column_name, rule, checked_rows, failing_rows) AS (
    SELECT 'bronze_cards', 'event_id', 'not_null', count(*), count(*) - count(event_id)
    FROM cc_swipes
    UNION ALL
    SELECT 'bronze_cards', 'event_id', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(event_id) OVER (PARTITION BY event_id) AS copies FROM cc_swipes)
    UNION ALL
    SELECT 'silver_upi', 'txn_id', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(txn_id) OVER (PARTITION BY txn_id) AS copies FROM silver_upi)
    UNION ALL
    SELECT 'silver_upi', 'event_timestamp', 'not_null', count(*), count(*) - count(event_timestamp)
    FROM silver_upi
    UNION ALL
    SELECT 'silver_upi', 'status', 'accepted_values', count(*),
           count(status) FILTER (status NOT IN ('SUCCESS', 'FAILED', 'PENDING'))
    FROM silver_upi
    UNION ALL
    SELECT 'silver_upi', 'receiver_bank', 'relationship', count(*),
           count(receiver_bank) - count(bank_code)
    FROM silver_upi LEFT JOIN banks ON receiver_bank = bank_code
    UNION ALL
    SELECT 'silver_cards', 'event_id', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(event_id) OVER (PARTITION BY event_id) AS copies FROM silver_cards)
    UNION ALL
    SELECT 'silver_cards', 'fraud_tier', 'accepted_values', count(*),
           count(fraud_tier) FILTER (fraud_tier NOT IN ('HIGH', 'MEDIUM', 'LOW'))
    FROM silver_cards
    UNION ALL
    SELECT 'silver_cards', 'mcc', 'relationship', count(*), count(mcc) - count(sector)
    FROM silver_cards LEFT JOIN merchant_categories USING (mcc)
    UNION ALL
    SELECT 'gold_upi_daily', 'batch_date', 'not_null', count(*), count(*) - count(batch_date)
    FROM gold
    UNION ALL
    SELECT 'gold_upi_daily', 'sender_bank', 'relationship', count(*),
           count(sender_bank) - count(bank_code)
    FROM gold LEFT JOIN banks ON sender_bank = bank_code
)
SELECT *, failing_rows = 0 AS passed FROM counts
