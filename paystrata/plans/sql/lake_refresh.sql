WITH transfer_deliveries AS (SELECT *, 1 AS run FROM $landed_records)
SELECT * FROM $lake_sizes
