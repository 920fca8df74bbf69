WITH cells AS (
    SELECT 'UPI' AS channel, event_timestamp::DATE AS event_date,
           unnest(['status', 'category', 'sender_bank', 'amount_digits']) AS field,
           unnest([status, category, sender_bank, length(floor(money)::VARCHAR)::VARCHAR]) AS code
    FROM $transfers
    UNION ALL
    SELECT 'CARD', event_date,
           unnest(['txn_status', 'card_type', 'pos_entry_mode', 'country', 'fraud_tier',
                   'amount_digits']),
           unnest([txn_status, card_type, pos_entry_mode, country, fraud_tier,
                   length(floor(money)::VARCHAR)::VARCHAR])
    FROM $swipes
), counts AS (
    SELECT d.channel, d.event_date, field, code,
           count(*) FILTER (c.event_date = d.event_date) AS own,
           count(*) FILTER (c.event_date < d.event_date) AS past
    FROM (SELECT DISTINCT channel, event_date FROM cells) AS d
    JOIN cells AS c
      ON c.channel = d.channel AND c.event_date BETWEEN d.event_date - 7 AND d.event_date
    GROUP BY ALL
), shares AS (
    SELECT *, (own + 0.5) / sum(own + 0.5) OVER whole AS p,
           (past + 0.5) / sum(past + 0.5) OVER whole AS q
    FROM counts
    WINDOW whole AS (PARTITION BY channel, field, event_date)
)
SELECT channel, field, event_date, sum(own)::BIGINT AS txn_count,
       sum(past)::BIGINT AS baseline_count, count(*) FILTER (past = 0) AS new_values,
       round(sum((p - q) * ln(p / q)), 6) AS stability_index
FROM shares
GROUP BY channel, field, event_date
HAVING baseline_count > 0
