WITH bad_hours AS (
    SELECT sender_bank, date_trunc('hour', event_timestamp) AS began,
           count(*) AS sent, count(*) FILTER (is_failed) AS failed
    FROM $transfers
    WHERE sender_bank IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
    HAVING failed >= 3 AND 2 * failed >= sent
), numbered AS (
    SELECT *, began - to_hours(row_number() OVER (PARTITION BY sender_bank ORDER BY began))
              AS episode
    FROM bad_hours
)
SELECT sender_bank, min(began) AS started_at, max(began) + INTERVAL 1 HOUR AS ended_at,
       count(*)::INT AS hours, sum(sent)::BIGINT AS txn_count, sum(failed)::BIGINT AS failed_count,
       failed_count / txn_count AS failure_rate
FROM numbered
GROUP BY sender_bank, episode
