-- The links from which rings are formed.
SELECT DISTINCT sender_vpa, device_id FROM $transfers WHERE sender_vpa IS NOT NULL
