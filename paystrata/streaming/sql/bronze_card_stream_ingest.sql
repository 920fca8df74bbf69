-- All columns but the time of the batch.
SELECT *, 'bronze' AS _layer, 'cc_stream' AS _pipeline FROM $decoded_messages
