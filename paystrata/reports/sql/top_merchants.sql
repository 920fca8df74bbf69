WITH merchants AS (
    SELECT event_date, coalesce(sector, 'UNKNOWN') AS sector, currency, merchant_id,
           count(*) AS txn_count, coalesce(sum(money), 0) AS spent
    FROM $swipes LEFT JOIN merchant_categories USING (mcc)
    WHERE txn_status = 'APPROVED' AND merchant_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, sector, currency,
       (row_number() OVER (market ORDER BY spent DESC, merchant_id))::INT AS position,
       merchant_id, txn_count, spent::DOUBLE AS total_amount,
       spent / nullif(sum(spent) OVER market, 0) AS spend_share
FROM merchants
WINDOW market AS (PARTITION BY event_date, sector, currency)
QUALIFY position <= 5
