-- All columns but the time of the run.
SELECT * EXCLUDE (landed_at), 'bronze' AS _layer, 'upi_batch' AS _pipeline FROM $landed_records
