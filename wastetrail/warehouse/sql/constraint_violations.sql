-- uses: table_rows, table_cells
SELECT table_name, row_key, column_name, 'null' AS rule
FROM table_cells
WHERE value IS NULL AND column_name NOT IN ('cas_number', 'generic_comment', 'register_comment')
UNION ALL
SELECT table_name, row_key, column_name, 'length'
FROM table_cells
WHERE length(value) > CASE
    WHEN column_name IN ('generic_transfer_class_id', 'country') THEN 3
    WHEN column_name = 'register' THEN 5
    WHEN column_name = 'national_transfer_class_id' THEN 6
    WHEN column_name = 'classification' THEN 10
    WHEN column_name IN ('national_facility_id', 'national_substance_id', 'generic_substance_id',
        'cas_number', 'chemical_in_category_cas', 'hierarchy_name') THEN 20
    WHEN column_name IN ('national_substance_name', 'national_transfer_class_name',
        'generic_comment') THEN 150
    WHEN column_name = 'register_comment' THEN 200
    WHEN column_name IN ('national_sector_name', 'generic_sector_name',
        'generic_transfer_class_name') THEN 250
    WHEN column_name IN ('generic_substance_name', 'chemical_in_category_name') THEN 300
END
UNION ALL
SELECT table_name, row_key, column_name, 'orphan'
FROM table_cells AS cell
ANTI JOIN table_rows AS parent ON parent.key_name = cell.column_name AND parent.row_key = cell.value
WHERE value IS NOT NULL AND column_name IN (SELECT key_name FROM table_rows)
