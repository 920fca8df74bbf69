SELECT txn_id, amount, status, "timestamp", batch_date, _source_file,
       if(landed_at < TIMESTAMP '2024-04-04', 1, 3) AS ingested_in_run
FROM $landed_records
