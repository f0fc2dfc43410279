-- uses: tri_numbered_reports, tri_filled_fields, tri_file_inventory, tri_positions
WITH columns_read AS (
    SELECT source_file, list(column_name) AS names
    FROM tri_file_inventory JOIN tri_positions USING (layout)
    WHERE used AND kind = 'amount'
        AND (layout = '3a' OR (column_name = 'potw_total') = (file_year < 2018))
    GROUP BY ALL
), cells AS (
    SELECT row_no, document_id, source_file, reporting_year, national_facility_id,
        national_sector_code, national_substance_id, national_substance_name, units,
        unnest(names) AS column_name
    FROM tri_numbered_reports JOIN columns_read USING (source_file)
    WHERE coalesce(national_substance_id, '') NOT IN ('TRD SECRT', 'MIXTURE')
)
SELECT cells.*, amounts.text,
    CASE WHEN regexp_full_match(amounts.text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN amounts.text::DECIMAL(24, 8) END AS amount,
    regexp_replace(bases.text, '^\s+|\s+$', '', 'g') AS basis
FROM cells
LEFT JOIN tri_filled_fields AS amounts
    ON amounts.row_no = cells.row_no AND amounts.name = column_name
LEFT JOIN tri_filled_fields AS bases
    ON bases.row_no = cells.row_no AND bases.name = column_name || '_basis'
