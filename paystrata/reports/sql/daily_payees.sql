-- The transfers whose most common payees are estimated.
SELECT batch_date, receiver_vpa FROM $transfers WHERE receiver_vpa IS NOT NULL
