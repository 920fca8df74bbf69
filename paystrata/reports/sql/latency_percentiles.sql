SELECT event_date, country, len(sorted) AS swipe_count,
       sorted[(50 * swipe_count + 99) // 100] AS p50_ms,
       sorted[(95 * swipe_count + 99) // 100] AS p95_ms,
       sorted[(99 * swipe_count + 99) // 100] AS p99_ms,
       sorted[swipe_count] AS max_ms, list_sum(sorted) / swipe_count AS mean_ms
FROM (
    SELECT event_date, country, list_sort(list(network_latency_ms)) AS sorted
    FROM $swipes
    WHERE network_latency_ms >= 0
    GROUP BY ALL
)
