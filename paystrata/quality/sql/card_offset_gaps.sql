WITH present AS (
    SELECT "partition", "offset", timezone('UTC', min(kafka_timestamp)) AS seen_at
    FROM (
        SELECT "partition", "offset", kafka_timestamp FROM cc_swipes
        UNION ALL
        SELECT "partition", "offset", "timestamp" FROM card_messages
    )
    GROUP BY ALL
)
SELECT "partition", "offset" + 1 AS first_missing, lead("offset") OVER topic - 1 AS last_missing,
       last_missing - "offset" AS missing_count,
       seen_at AS time_before, lead(seen_at) OVER topic AS time_after
FROM present
WINDOW topic AS (PARTITION BY "partition" ORDER BY "offset")
QUALIFY missing_count > 0
