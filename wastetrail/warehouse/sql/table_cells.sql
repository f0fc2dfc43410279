-- uses: table_rows
SELECT table_name, key_name, row_key, unnest(json_keys(fields)) AS column_name,
    unnest(json_extract_string(fields, '$.*')) AS value
FROM table_rows
