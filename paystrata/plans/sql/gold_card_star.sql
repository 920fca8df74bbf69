-- All columns but the merchant's key, whose numbers are arbitrary.
SELECT event_id, event_date, sha256('sample-salt:' || card_token) AS card_key,
       CASE WHEN card_token IS NOT NULL THEN min(event_time) OVER (PARTITION BY card_token) END
           AS card_first_seen,
       swipe.merchant_id, merchant.version AS merchant_version, merchant.merchant_name,
       merchant.city, CASE WHEN version > 0 THEN coalesce(sector, 'UNKNOWN') END AS sector,
       currency, amount_usd, txn_status, fraud_tier
FROM $swipes AS swipe
LEFT JOIN $merchant_history AS merchant
    ON merchant.merchant_id = swipe.merchant_id
   AND valid_from <= event_time AND coalesce(valid_to, 'infinity') > event_time
LEFT JOIN merchant_categories AS category ON category.mcc = merchant.mcc
