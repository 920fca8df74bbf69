-- Each message with its text, and with its payload if that text is a JSON object.
SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN text::JSON END AS payload
FROM (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS kafka_timestamp, value,
           try(decode(value)) AS text
    FROM card_messages
)
