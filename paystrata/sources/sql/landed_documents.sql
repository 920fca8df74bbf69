-- The first JSON document of each .json file as a list of records; null if it is unreadable.
SELECT file_name, timezone('UTC', landed_at) AS landed_at, body,
       CASE
           WHEN regexp_full_match(body, '\s*') THEN []::JSON[]
           WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
           WHEN json_type(document) = 'OBJECT' THEN [document]
       END AS records
FROM (
    SELECT *, coalesce(try_cast(body AS JSON), try_cast(split_part(body, chr(10), 1) AS JSON))
              AS document
    FROM upi_files
    WHERE ends_with(file_name, '.json')
)
