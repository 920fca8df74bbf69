-- All columns but the number of files.
SELECT batch_date, count(*) AS rows_before, count(*) FILTER (is_first) AS rows_after,
       rows_before - rows_after AS rows_removed
FROM (
    SELECT batch_date, rank() OVER (
        PARTITION BY txn_id, amount, status, category, sender_bank, receiver_bank, "timestamp",
                     batch_date, sender_vpa, receiver_vpa, device_id, note, _source_file, _layer,
                     _pipeline
        ORDER BY _ingestion_timestamp
    ) = 1 AS is_first
    FROM upi_transactions
)
GROUP BY batch_date
