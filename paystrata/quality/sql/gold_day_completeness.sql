WITH arrivals AS (
    SELECT channel, event_date, greatest(ingested_at::DATE - event_date, 0)::INT AS waited
    FROM $payments
    WHERE event_date IS NOT NULL
)
SELECT channel, event_date, days_late, count(*) FILTER (waited = days_late) AS added_count,
       count(*) FILTER (waited <= days_late) AS known_count, count(*) AS final_count,
       known_count / final_count AS completeness
FROM (SELECT DISTINCT channel, event_date, waited AS days_late FROM arrivals)
JOIN arrivals USING (channel, event_date)
GROUP BY channel, event_date, days_late
