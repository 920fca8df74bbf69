WITH letters AS $card_dead_letters,
stored AS (
    SELECT event_id
    FROM $decoded_messages ANTI JOIN letters USING ("partition", "offset")
    WHERE amount > 0
), repaired AS (
    SELECT "partition", "offset", letters.kafka_timestamp, payload ->> 'event_id' AS id,
           CASE WHEN json_type(payload, 'amount') = 'DOUBLE'
                  OR regexp_full_match(payload ->> 'amount', '[+-]?\d+(\.\d+)?')
                THEN (payload ->> 'amount')::DOUBLE END AS amount,
           if((payload ->> 'is_declined') = 'true', 'DECLINED', 'APPROVED') AS status,
           coalesce(id IS NOT NULL AND amount > 0, false) AS is_valid
    FROM letters JOIN $message_payloads USING ("partition", "offset")
    WHERE reason = 'malformed' AND payload IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, is_valid ORDER BY kafka_timestamp, "partition", "offset"
    ) > 1 OR id IN (SELECT event_id FROM stored) AS is_known
    FROM repaired
)
SELECT "partition", "offset", reason,
       CASE
           WHEN is_valid IS NULL THEN 'unrepairable'
           WHEN NOT is_valid THEN 'invalid'
           WHEN is_known THEN 'duplicate'
           ELSE 'inserted'
       END AS outcome,
       CASE WHEN outcome = 'inserted' THEN id END AS event_id,
       CASE WHEN outcome = 'inserted' THEN $rounded_amount END AS amount_usd,
       CASE WHEN outcome = 'inserted' THEN status END AS txn_status
FROM letters LEFT JOIN placed USING ("partition", "offset")
