WITH centred AS (
    SELECT *, count(*) OVER market AS size, quantile_disc(money, 0.5) OVER market AS middle
    FROM $swipes
    WHERE money IS NOT NULL
    WINDOW market AS (PARTITION BY mcc, currency)
), spread AS (
    SELECT *, quantile_disc(abs(money - middle), 0.5) OVER (PARTITION BY mcc, currency) AS deviation
    FROM centred
)
SELECT event_id, mcc, currency, amount_usd, middle::DOUBLE AS median_amount,
       deviation::DOUBLE AS median_deviation, (money - middle) / deviation AS deviations
FROM spread
WHERE size >= 20 AND deviation > 0 AND money - middle > 10 * deviation
