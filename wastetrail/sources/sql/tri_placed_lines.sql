-- uses: tri_file_lines
-- Reads each file at its "places", which the user of this defines.
WITH filled AS (
    SELECT file_id, line_no, layout, file_year, column_name, place, kind,
        nullif(fields[place + 1], '') AS value
    FROM tri_file_lines JOIN places USING (file_id)
    WHERE line_no > 1 AND fields <> [''] AND len(fields) <= width
)
SELECT file_id, line_no, layout, file_year,
    max(value) FILTER (column_name = 'national_facility_id') AS national_facility_id,
    max(value) FILTER (column_name = 'national_substance_id') AS national_substance_id,
    max(value) FILTER (column_name = 'national_substance_name') AS national_substance_name,
    max(value) FILTER (column_name = 'units') AS units,
    try_cast(max(value) FILTER (column_name = 'reporting_year') AS INT) AS reporting_year,
    try_cast(max(value) FILTER (column_name = 'national_sector_code') AS INT)
        AS national_sector_code,
    coalesce(
        string_agg(column_name || '=' || value, '|' ORDER BY place) FILTER (kind <> 'identity'),
        '') AS cells
FROM filled
GROUP BY ALL
