-- Every field of every landed record, nested ones included, with its JSON type.
WITH RECURSIVE found AS (
    SELECT file_name, landed_at, 0 AS depth, NULL::VARCHAR AS field_path, unnest(records) AS content
    FROM $landed_documents
    UNION ALL
    SELECT file_name, landed_at, depth + 1, concat_ws('.', field_path, name), content -> name
    FROM (SELECT *, unnest(json_keys(content)) AS name FROM found)
)
SELECT * EXCLUDE (content),
       CASE coalesce(json_type(content), 'NULL')
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'integer'
           WHEN 'UBIGINT' THEN 'integer'
           WHEN 'DOUBLE' THEN 'fraction'
           ELSE lower(coalesce(json_type(content), 'NULL'))
       END AS kind
FROM found
WHERE depth > 0
