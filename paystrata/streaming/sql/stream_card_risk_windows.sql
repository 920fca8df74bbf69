SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, country,
       count(*) AS txn_count,
       count(*) FILTER (txn_status = 'DECLINED') AS declined_count,
       count(*) FILTER (is_fraud_flagged) AS flagged_count,
       count(*) FILTER (fraud_tier = 'HIGH') AS high_risk_count
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
    FROM $timely_swipes
)
GROUP BY ALL
