WITH active AS (
    SELECT DISTINCT channel, payer, date_trunc('week', event_time)::DATE AS monday
    FROM $payments
    WHERE NOT unsuccessful AND payer IS NOT NULL AND event_time IS NOT NULL
), counted AS (
    SELECT channel, cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since,
           count(*) AS active_payers
    FROM (SELECT *, min(monday) OVER (PARTITION BY channel, payer) AS cohort_week FROM active)
    GROUP BY ALL
)
SELECT *, first_value(active_payers) OVER (PARTITION BY channel, cohort_week ORDER BY weeks_since)
          AS cohort_size,
       active_payers / cohort_size AS retention
FROM counted
