WITH usable AS (FROM $timely_swipes WHERE card_token IS NOT NULL AND merchant_id IS NOT NULL)
SELECT decline.event_id AS declined_event_id, approval.event_id AS approved_event_id,
       decline.card_token, decline.merchant_id, decline.event_time AS declined_at,
       (epoch_us(approval.event_time) - epoch_us(decline.event_time)) / 1e6 AS wait_seconds
FROM usable AS decline
LEFT JOIN (FROM usable WHERE txn_status = 'APPROVED') AS approval
    ON approval.card_token = decline.card_token
    AND approval.merchant_id = decline.merchant_id
    AND approval.event_time > decline.event_time
    AND approval.event_time <= decline.event_time + INTERVAL 10 MINUTE
WHERE decline.txn_status = 'DECLINED'
