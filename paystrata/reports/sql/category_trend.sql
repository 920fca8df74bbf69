WITH daily AS (
    SELECT category, event_timestamp::DATE AS event_date, count(*) AS txn_count,
           coalesce(sum(money), 0) AS spent
    FROM $transfers
    WHERE NOT is_failed AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT category, event_date, txn_count, spent::DOUBLE AS total_amount,
       spent / (SELECT nullif(sum(spent), 0) FROM daily WHERE event_date = own.event_date)
           AS day_share,
       (SELECT sum(spent)::DOUBLE FROM daily
        WHERE category IS NOT DISTINCT FROM own.category
          AND event_date BETWEEN own.event_date - 6 AND own.event_date) AS amount_7d,
       spent / (SELECT nullif(spent, 0) FROM daily
                WHERE category IS NOT DISTINCT FROM own.category
                  AND event_date = own.event_date - 7) AS week_ratio
FROM daily AS own
