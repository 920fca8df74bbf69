-- The payments whose distinct payers are estimated.
SELECT channel, event_date, payer FROM $payments WHERE payer IS NOT NULL AND event_time IS NOT NULL
