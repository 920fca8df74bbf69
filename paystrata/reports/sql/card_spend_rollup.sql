SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'currency' END
           AS level,
       currency, country, city, count(*) AS txn_count, count(DISTINCT card_token) AS card_count,
       coalesce(sum(money), 0)::DOUBLE AS total_amount,
       coalesce(sum(money) FILTER (is_fraud_flagged), 0)::DOUBLE AS flagged_amount
FROM $swipes
WHERE txn_status = 'APPROVED'
GROUP BY currency, ROLLUP (country, city)
