WITH faults AS (
    SELECT file_name,
           string_agg(DISTINCT name, ',' ORDER BY name) FILTER (NOT is_known) AS new_fields,
           string_agg(DISTINCT name, ',' ORDER BY name) FILTER (NOT fits) AS changed_fields
    FROM (
        SELECT file_name, field_path AS name,
               name IN ('txn_id', 'amount', 'status', 'category', 'sender_bank', 'receiver_bank',
                        'timestamp', 'batch_date', 'sender_vpa', 'receiver_vpa', 'device_id',
                        'note') AS is_known,
               if(name = 'amount', kind IN ('integer', 'fraction'), kind = 'string')
                   OR kind = 'null' AS fits
        FROM $record_fields
        WHERE depth = 1
    )
    GROUP BY file_name
)
SELECT file_name,
       CASE
           WHEN records IS NULL THEN 'unreadable'
           WHEN new_fields IS NOT NULL THEN 'new_column'
           WHEN changed_fields IS NOT NULL THEN 'changed_type'
           ELSE 'accepted'
       END AS verdict,
       coalesce(new_fields, changed_fields) AS fields,
       if(verdict = 'accepted', len(records), 0) AS rows_appended
FROM $landed_documents LEFT JOIN faults USING (file_name)
