-- The hours that are forecast for each bank, with their counts and those of a week before.
WITH hours AS (
    SELECT sender_bank, date_trunc('hour', event_timestamp) AS started, count(*) AS sent
    FROM $transfers
    WHERE sender_bank IS NOT NULL
    GROUP BY ALL
)
SELECT sender_bank, TIMESTAMP '2024-03-25' + to_hours(ahead) AS hour_start,
       sum(if(started = hour_start, sent, 0))::BIGINT AS actual_count,
       sum(if(started + INTERVAL 7 DAY = hour_start, sent, 0))::BIGINT AS last_week_count
FROM (SELECT *, unnest(range(168)) AS ahead FROM hours)
GROUP BY sender_bank, ahead
HAVING min(started) < '2024-03-25'
