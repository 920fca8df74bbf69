SELECT field_path, kind AS json_type, count(*) AS record_count,
       count(DISTINCT file_name) AS file_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM $record_fields
GROUP BY field_path, kind
