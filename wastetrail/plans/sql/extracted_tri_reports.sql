-- uses: tri_files_extract
SELECT *, file_id AS document_id, format('US_{}_{}.txt', layout, file_year) AS source_file
FROM tri_files_extract
