-- uses: tri_numbered_reports
SELECT row_no, split_part(cell, '=', 1) AS name, cell[length(name) + 2:] AS text
FROM (SELECT row_no, unnest(string_split(cells, '|')) AS cell FROM tri_numbered_reports)
