-- uses: table_rows, table_cells, constraint_violations
WITH RECURSIVE rejected AS (
    SELECT key_name, row_key, 'invalid' AS verdict
    FROM table_rows SEMI JOIN constraint_violations USING (table_name, row_key)
    UNION
    SELECT cell.key_name, cell.row_key, 'blocked'
    FROM rejected
    JOIN table_cells AS cell ON column_name = rejected.key_name AND value = rejected.row_key
    WHERE column_name NOT IN (cell.key_name, 'register')
)
SELECT table_rows.*, coalesce(verdict, 'loaded') AS verdict
FROM table_rows
LEFT JOIN (SELECT key_name, row_key, max(verdict) AS verdict FROM rejected GROUP BY ALL)
    USING (key_name, row_key)
