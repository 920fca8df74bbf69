WITH silver_cards AS $swipes
SELECT * FROM $card_risk_summary
