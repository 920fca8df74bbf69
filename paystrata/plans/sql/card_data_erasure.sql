WITH closed AS (
    SELECT card_token FROM $labelled_swipes WHERE is_fraud AND card_token IS NOT NULL
), layers AS (
    SELECT 'bronze' AS layer, event_date, card_token, cardholder_name, last_four FROM cc_swipes
    UNION ALL
    SELECT 'silver', event_date, card_token, cardholder_name, last_four FROM $swipes
)
SELECT layer, event_date, count(*) AS row_count,
       count(*) FILTER (
           card_token IN (FROM closed) OR coalesce(card_token, cardholder_name, last_four) IS NULL
       ) AS anonymous_rows,
       count(DISTINCT card_token) FILTER (card_token NOT IN (FROM closed)) AS card_count
FROM layers
GROUP BY layer, event_date
