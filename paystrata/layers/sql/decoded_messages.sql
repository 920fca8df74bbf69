-- One bronze row per card message.
SELECT * EXCLUDE (time_text), $parsed_time AS event_time, $parsed_time::DATE AS event_date
FROM (
    SELECT payload ->> 'event_id' AS event_id,
           payload ->> 'event_time' AS time_text,
           payload ->> 'card_token' AS card_token,
           payload ->> 'card_type' AS card_type,
           payload ->> 'last_four' AS last_four,
           payload ->> 'cardholder_name' AS cardholder_name,
           payload ->> 'merchant_name' AS merchant_name,
           payload ->> 'merchant_id' AS merchant_id,
           payload ->> 'mcc' AS mcc,
           payload ->> 'mcc_description' AS mcc_description,
           CASE WHEN json_type(payload, 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (payload ->> 'amount')::DOUBLE END AS amount,
           payload ->> 'currency' AS currency,
           payload ->> 'terminal_id' AS terminal_id,
           payload ->> 'pos_entry_mode' AS pos_entry_mode,
           payload ->> 'country' AS country,
           payload ->> 'city' AS city,
           payload ->> 'zip_code' AS zip_code,
           payload ->> 'approval_code' AS approval_code,
           payload ->> 'response_code' AS response_code,
           CASE WHEN json_type(payload, 'is_declined') = 'BOOLEAN'
                THEN (payload ->> 'is_declined')::BOOLEAN END AS is_declined,
           CASE WHEN json_type(payload, 'fraud_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (payload ->> 'fraud_score')::DOUBLE END AS fraud_score,
           CASE WHEN json_type(payload, 'network_latency_ms') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> 'network_latency_ms' AS INT) END AS network_latency_ms,
           kafka_timestamp, "partition", "offset"
    FROM $message_payloads
)
