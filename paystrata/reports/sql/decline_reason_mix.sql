SELECT card_type, pos_entry_mode, response_code, count(*) AS declined_count, segment_swipes,
       count(*) / segment_declines AS share_of_declines,
       count(*) / segment_swipes AS share_of_swipes
FROM (
    SELECT *, count(*) OVER segment AS segment_swipes,
           count(*) FILTER (txn_status = 'DECLINED') OVER segment AS segment_declines
    FROM $swipes
    WINDOW segment AS (PARTITION BY card_type, pos_entry_mode)
)
WHERE txn_status = 'DECLINED'
GROUP BY card_type, pos_entry_mode, response_code, segment_swipes, segment_declines
