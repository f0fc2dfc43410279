-- uses: tri_files_extract
SELECT layout, file_year, count(DISTINCT file_id) AS files, count(*) AS report_rows,
    count(DISTINCT national_facility_id) AS facilities
FROM tri_files_extract
GROUP BY ALL
