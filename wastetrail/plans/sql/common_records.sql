-- uses: npi_harmonise, npri_harmonise, tri_harmonise
SELECT *,
    row_number() OVER (
        ORDER BY country, reporting_year, national_facility_id, national_sector_code,
            national_substance_id, national_substance_name, national_transfer_class_name,
            transfer_amount_kg, reliability_score, cas_number) AS line_id
FROM (FROM npi_harmonise UNION ALL FROM npri_harmonise UNION ALL FROM tri_harmonise)
