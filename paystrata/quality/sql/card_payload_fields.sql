WITH RECURSIVE entries AS (
    SELECT kafka_timestamp, NULL::VARCHAR AS field, payload AS content FROM $message_payloads
    UNION ALL
    SELECT kafka_timestamp, concat_ws('.', field, name), content -> name
    FROM (SELECT *, unnest(json_keys(content)) AS name FROM entries)
)
SELECT field,
       CASE coalesce(json_type(content), 'NULL')
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'integer'
           WHEN 'UBIGINT' THEN 'integer'
           WHEN 'DOUBLE' THEN 'fraction'
           ELSE lower(coalesce(json_type(content), 'NULL'))
       END AS json_type,
       field IN ('event_id', 'event_time', 'card_token', 'card_type', 'last_four',
                 'cardholder_name', 'merchant_name', 'merchant_id', 'mcc', 'mcc_description',
                 'amount', 'currency', 'terminal_id', 'pos_entry_mode', 'country', 'city',
                 'zip_code', 'approval_code', 'response_code', 'is_declined', 'fraud_score',
                 'network_latency_ms') AS is_ingested,
       count(*) AS message_count,
       min(kafka_timestamp) AS first_seen,
       max(kafka_timestamp) AS last_seen
FROM entries
WHERE field IS NOT NULL
GROUP BY ALL
