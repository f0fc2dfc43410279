-- uses: tri_current_totals
SELECT *
FROM tri_current_totals
WHERE national_transfer_class_name IN (
    'impoundment', 'impoundment_rcra', 'impoundment_other', 'landfill_other', 'landfill_rcra')
QUALIFY row_number() OVER (
    PARTITION BY national_transfer_class_name, national_facility_id, national_sector_code,
        national_substance_id
    ORDER BY reporting_year, national_substance_name, reported_code, reported_substance_id) = 1
