SELECT "partition", "offset", kafka_timestamp,
       CASE
           WHEN value IS NULL OR regexp_full_match(text, '\s*') THEN 'empty'
           WHEN payload IS NULL
             OR (amount IS NULL AND (payload ->> 'amount') IS NOT NULL)
             OR (fraud_score IS NULL AND (payload ->> 'fraud_score') IS NOT NULL)
             OR (is_declined IS NULL AND (payload ->> 'is_declined') IS NOT NULL)
             OR (network_latency_ms IS NULL AND (payload ->> 'network_latency_ms') IS NOT NULL)
               THEN 'malformed'
           WHEN event_id IS NULL THEN 'missing_key'
       END AS reason,
       value AS raw_value
FROM $decoded_messages JOIN $message_payloads USING ("partition", "offset", kafka_timestamp)
WHERE reason IS NOT NULL
