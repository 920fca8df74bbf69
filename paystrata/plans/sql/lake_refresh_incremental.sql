WITH transfer_deliveries AS (
    SELECT *, if(landed_at < TIMESTAMP '2024-04-04', 1, 2) AS run FROM $landed_records
)
SELECT * FROM $lake_sizes
