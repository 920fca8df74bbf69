SELECT event_id, event_date, fraud_tier,
       (row_number() OVER (stratum ORDER BY sha256('review:' || event_id)))::INT AS draw_order,
       count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 20) AS weight
FROM $swipes
WINDOW stratum AS (PARTITION BY event_date, fraud_tier)
QUALIFY draw_order <= 20
