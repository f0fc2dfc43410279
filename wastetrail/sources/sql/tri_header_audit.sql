-- uses: tri_file_lines, tri_positions
SELECT file_id, layout, column_name, place AS configured_position,
    list_position([lower(trim(label, ' ')) FOR label IN fields], column_name) - 1 AS found_position,
    if(found_position IS NULL, 'missing', 'moved') AS problem
FROM tri_file_lines JOIN tri_positions USING (layout)
WHERE line_no = 1 AND found_position IS DISTINCT FROM place
