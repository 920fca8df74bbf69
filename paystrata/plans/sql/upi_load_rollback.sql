WITH withdrawn AS (
    SELECT _source_file FROM $stored_transfers
    GROUP BY _source_file
    HAVING min(_ingestion_timestamp)::DATE BETWEEN '2024-03-12' AND '2024-03-14'
), later AS (
    WITH transfer_deliveries AS (
        SELECT *, _ingestion_timestamp AS run
        FROM $stored_transfers ANTI JOIN withdrawn USING (_source_file)
    )
    SELECT * EXCLUDE (_source_file, amount, "timestamp", time_text) FROM $first_transfers
), earlier AS (
    SELECT * EXCLUDE (_source_file, amount, "timestamp", time_text) FROM $transfers
    WHERE txn_id IN (
        SELECT trim(txn_id, ' ') FROM $stored_transfers SEMI JOIN withdrawn USING (_source_file)
        WHERE amount >= 1
    )
)
SELECT earlier.txn_id,
       CASE
           WHEN later.txn_id IS NULL THEN 'removed'
           WHEN earlier IS NOT DISTINCT FROM later THEN 'kept'
           ELSE 'replaced'
       END AS outcome,
       earlier.batch_date AS old_batch_date, earlier.status AS old_status,
       earlier.amount_inr AS old_amount_inr, later.batch_date AS new_batch_date,
       later.status AS new_status, later.amount_inr AS new_amount_inr,
       (SELECT count(*) FROM later AS other
        WHERE other.batch_date IS NOT DISTINCT FROM earlier.batch_date
          AND other.sender_bank IS NOT DISTINCT FROM earlier.sender_bank
          AND other.category IS NOT DISTINCT FROM earlier.category) AS gold_txn_count
FROM earlier LEFT JOIN later ON later.txn_id = earlier.txn_id
