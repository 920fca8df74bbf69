WITH silver_upi AS $transfers
SELECT * FROM $upi_daily_summary
