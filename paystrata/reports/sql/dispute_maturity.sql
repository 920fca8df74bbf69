WITH approved AS (
    SELECT date_trunc('week', event_time)::DATE AS swipe_week, event_time, _ingestion_timestamp,
           (SELECT min(greatest(epoch_us(opened_at) - epoch_us(event_time), 0) // 86400000000)
            FROM card_disputes AS d WHERE d.event_id = s.event_id)::INT AS waited
    FROM $swipes AS s
    WHERE txn_status = 'APPROVED' AND event_time IS NOT NULL
), aged AS (
    SELECT *, greatest(epoch_us(greatest(
               max(_ingestion_timestamp) OVER (),
               (SELECT timezone('UTC', max(opened_at)) FROM card_disputes)
           )) - epoch_us(event_time), 0) // 86400000000 AS age
    FROM approved
)
SELECT swipe_week, days_after, count(*) FILTER (waited = days_after) AS newly_disputed,
       count(*) FILTER (waited <= days_after) AS disputed_so_far, count(*) AS week_swipes,
       disputed_so_far / week_swipes AS dispute_rate, days_after < min(age) AS is_final
FROM (SELECT swipe_week, unnest(range(max(age) + 1)) AS days_after FROM aged GROUP BY swipe_week)
JOIN aged USING (swipe_week)
GROUP BY swipe_week, days_after
