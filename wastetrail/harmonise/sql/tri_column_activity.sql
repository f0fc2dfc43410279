-- uses: tri_cells
SELECT source_file, column_name, count(*) AS report_rows,
    count(*) FILTER (amount IS NULL) AS null_cells,
    count(text) FILTER (amount IS NULL) AS unreadable_cells,
    count(*) FILTER (amount = 0) AS zero_cells,
    report_rows IN (null_cells, zero_cells) AS skipped
FROM tri_cells
GROUP BY source_file, column_name
