-- The size of each table of a lake that was fed transfer_deliveries and the extract's messages.
WITH silver_upi AS $first_transfers,
silver_cards AS $streamed_swipes,
stored (table_name, day, payments) AS (
    SELECT 'bronze_upi', batch_date, 1 FROM transfer_deliveries
    UNION ALL SELECT 'bronze_cards', event_date::VARCHAR, 1 FROM $decoded_messages
    UNION ALL SELECT 'silver_upi', batch_date, 1 FROM silver_upi
    UNION ALL SELECT 'silver_cards', event_date::VARCHAR, 1 FROM silver_cards
    UNION ALL SELECT 'gold_upi_daily', batch_date, txn_count FROM $upi_daily_summary
    UNION ALL SELECT 'gold_card_risk_daily', event_date::VARCHAR, txn_count FROM $card_risk_summary
    UNION ALL SELECT 'gold_channel_daily', event_timestamp::DATE::VARCHAR AS day, count(*)
              FROM silver_upi GROUP BY day
    UNION ALL SELECT 'gold_channel_daily', event_date::VARCHAR AS day, count(*)
              FROM silver_cards GROUP BY day, currency
)
SELECT table_name, count(payments) AS row_count,
       coalesce(sum(payments), 0)::BIGINT AS payment_count, count(DISTINCT day) AS day_count
FROM (
    SELECT unnest(['bronze_upi', 'bronze_cards', 'silver_upi', 'silver_cards', 'gold_upi_daily',
                   'gold_card_risk_daily', 'gold_channel_daily']) AS table_name
) LEFT JOIN stored USING (table_name)
GROUP BY table_name
