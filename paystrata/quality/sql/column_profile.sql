WITH cells AS (
    SELECT 'upi_transactions' AS table_name, true AS is_cell, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (amount + 0.0 AS amount)
                                           FROM upi_transactions))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cc_swipes', true, *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (amount + 0.0 AS amount, fraud_score + 0.0 AS fraud_score)
                FROM cc_swipes))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), kinds (table_name, column_name, is_text) AS (
    SELECT 'upi_transactions', column_name, column_type = 'VARCHAR' FROM (DESCRIBE upi_transactions)
    UNION ALL
    SELECT 'cc_swipes', column_name, column_type = 'VARCHAR' FROM (DESCRIBE cc_swipes)
)
SELECT table_name, column_name, count(is_cell) AS row_count,
       count(is_cell) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
       if(is_text, count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)), NULL) AS padded_count,
       if(is_text, max(length(cell)), NULL)::INT AS max_length
FROM kinds LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
