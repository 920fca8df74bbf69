WITH silver_cards AS $merged_swipes
SELECT *, EXISTS (
    FROM silver_cards AS swipe
    WHERE swipe.run = 2 AND swipe.event_date IS NOT DISTINCT FROM gold.event_date
) AS refreshed
FROM $card_risk_summary AS gold
