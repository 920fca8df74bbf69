-- All columns but the time of the run.
SELECT * EXCLUDE (amount, is_declined, "partition", "offset", kafka_timestamp, run, money)
         REPLACE ('silver' AS _layer)
FROM $swipes
