SELECT file_name, timezone('UTC', landed_at) AS landed_at,
       CASE
           WHEN NOT ends_with(file_name, '.json') THEN 'ignored'
           WHEN len(lines) = 0 THEN 'empty'
           WHEN json_type(document) IN ('ARRAY', 'OBJECT') THEN lower(json_type(document))
           WHEN len([line FOR line IN lines IF json_type(try_cast(line AS JSON)) = 'OBJECT'])
                = len(lines) THEN 'lines'
           ELSE 'unreadable'
       END AS shape,
       strlen(body) AS body_bytes,
       CASE WHEN shape = 'array' THEN json_array_length(document)::BIGINT
            ELSE (shape IN ('object', 'lines'))::BIGINT END AS records_loaded,
       if(shape = 'lines', len(lines) - 1, 0) AS records_skipped
FROM (
    SELECT *, try_cast(body AS JSON) AS document,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '\S')] AS lines
    FROM upi_files
)
