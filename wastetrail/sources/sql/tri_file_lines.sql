-- uses: latest_downloads
WITH files AS (
    SELECT file_id, file_name[4:5] AS layout, try_cast(file_name[7:10] AS INT) AS file_year,
        regexp_split_to_array(
            array_to_string(
                [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], ''),
            '\r?\n') AS lines
    FROM latest_downloads
    WHERE source = 'tri_file' AND regexp_full_match(file_name, 'US_3[abc]_\d{4}\.txt')
)
SELECT file_id, layout, file_year,
    generate_subscripts(coalesce(lines, ['']), 1)::INT AS line_no,
    string_split(unnest(coalesce(lines, [''])), chr(9)) AS fields,
    CASE layout WHEN '3a' THEN 170 WHEN '3b' THEN 122 ELSE 106 END AS width
FROM files
WHERE layout = '3a' OR layout = if(file_year <= 2010, '3b', '3c')
