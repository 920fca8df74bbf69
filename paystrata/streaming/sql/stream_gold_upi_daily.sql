WITH transfer_deliveries AS (
    SELECT *, dense_rank() OVER (ORDER BY landed_at, _source_file) AS run FROM $landed_records
), silver_upi AS $first_transfers
SELECT * FROM $upi_daily_summary
