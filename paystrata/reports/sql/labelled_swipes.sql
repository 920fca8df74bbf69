-- The silver swipes, with whether each was disputed at all and whether as fraud.
SELECT *,
       EXISTS (FROM card_disputes AS d WHERE d.event_id = s.event_id) AS is_disputed,
       EXISTS (FROM card_disputes AS d WHERE d.event_id = s.event_id AND reason = 'FRAUD')
           AS is_fraud
FROM $swipes AS s
