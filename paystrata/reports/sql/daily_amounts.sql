-- The amounts whose quantiles are estimated.
SELECT event_date, channel, currency, money FROM $payments WHERE money IS NOT NULL
