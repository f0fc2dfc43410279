-- uses: npri_file_records
SELECT file_id, source_file,
    try_cast(fields[1] AS INT) AS reporting_year,
    nullif(fields[2], '') AS national_facility_id,
    try_cast(fields[5] AS INT) AS national_sector_code,
    nullif(fields[7], '') AS national_substance_id,
    nullif(fields[8], '') AS national_substance_name,
    CASE source_file WHEN 'disposals' THEN nullif(fields[10], '') END AS group_name,
    nullif(fields[12], '') AS national_transfer_class_name,
    try_cast(fields[14] AS DOUBLE) AS quantity,
    nullif(fields[15], '') AS units,
    nullif(fields[16], '') AS basis
FROM npri_file_records
WHERE len(fields) <= 16
