SELECT "partition", "offset", event_id, event_date, amount,
       CASE WHEN kafka_timestamp >= TIMESTAMP '2024-04-04' THEN payload ->> 'wallet_provider' END
           AS wallet_provider
FROM $decoded_messages JOIN $message_payloads USING ("partition", "offset", kafka_timestamp)
