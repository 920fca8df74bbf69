-- One row per record in the landing folder, and one row of nulls per unreadable file.
SELECT record ->> 'txn_id' AS txn_id,
       CASE WHEN regexp_full_match(record ->> 'amount', '[\s\d.eE+-]+')
            THEN try_cast(record ->> 'amount' AS DOUBLE) END AS amount,
       record ->> 'status' AS status,
       record ->> 'category' AS category,
       record ->> 'sender_bank' AS sender_bank,
       record ->> 'receiver_bank' AS receiver_bank,
       record ->> 'timestamp' AS "timestamp",
       record ->> 'batch_date' AS batch_date,
       record ->> 'sender_vpa' AS sender_vpa,
       record ->> 'receiver_vpa' AS receiver_vpa,
       record ->> 'device_id' AS device_id,
       record ->> 'note' AS note,
       file_name AS _source_file,
       landed_at
FROM (SELECT file_name, landed_at, unnest(coalesce(records, [NULL])) AS record FROM $landed_documents)
