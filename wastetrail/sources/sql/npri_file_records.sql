-- uses: latest_downloads
-- Of the pieces between quotes, every other one lies outside them; only there do separators count.
WITH pieces AS (
    SELECT file_id, file_name, string_split(decode(content), '"') AS parts
    FROM latest_downloads
    WHERE source = 'npri_file'
), marked AS (
    SELECT file_id, file_name,
        array_to_string(list_transform(parts, lambda part, place: CASE
            WHEN place % 2 = 0 THEN part
            WHEN part = '' AND place NOT IN (1, len(parts)) THEN '"'
            ELSE regexp_replace(replace(part, ',', chr(31)), '\r?\n', chr(30), 'g')
        END), '') AS text
    FROM pieces
)
SELECT file_id,
    nullif(regexp_extract(file_name, '^NPRI_(transfers|disposals)\.csv$', 1), '') AS source_file,
    string_split(
        unnest([line FOR line IN string_split(text, chr(30)) IF line <> ''][2:]), chr(31)) AS fields
FROM marked
