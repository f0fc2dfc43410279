-- uses: tri_cells, tri_column_activity
SELECT tri_cells.* EXCLUDE (column_name, text, amount, basis),
    if(column_name LIKE 'potw%', 'potw_total', column_name) AS national_transfer_class_name,
    amount, basis,
    amount * CASE lower(units) WHEN 'pounds' THEN 0.453592 WHEN 'grams' THEN 0.001 END AS kg
FROM tri_cells JOIN tri_column_activity USING (source_file, column_name)
WHERE NOT skipped AND amount IS NOT NULL
    AND (amount <> 0 OR basis IN ('O', 'C', 'E', 'E1', 'E2', 'M', 'M1', 'M2'))
