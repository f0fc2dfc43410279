-- uses: tri_file_lines, tri_positions
SELECT file_id, column_name, kind, place
FROM tri_file_lines JOIN tri_positions USING (layout)
WHERE line_no = 1
