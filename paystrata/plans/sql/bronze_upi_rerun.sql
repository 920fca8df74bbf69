WITH transfer_deliveries AS (
    SELECT *, 1 AS run FROM $landed_records WHERE landed_at < TIMESTAMP '2024-04-04'
    UNION ALL
    SELECT *, 2 AS run FROM $landed_records
), stored AS (
    SELECT batch_date, run, true AS is_bronze FROM transfer_deliveries
    UNION ALL
    SELECT batch_date, run, false FROM $first_transfers
)
SELECT batch_date,
       count(*) FILTER (is_bronze AND run = 1) AS bronze_rows_first,
       count(*) FILTER (NOT is_bronze AND run = 1) AS silver_rows_first,
       count(*) FILTER (is_bronze) AS bronze_rows,
       count(*) FILTER (NOT is_bronze) AS silver_rows
FROM stored
GROUP BY batch_date
