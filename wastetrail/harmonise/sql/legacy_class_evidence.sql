SELECT national_transfer_class_name, national_facility_id, national_sector_code,
    national_substance_id, reporting_year, line_id, transfer_amount_kg
FROM staged_records
WHERE country = 'USA' AND national_sector_code IS NOT NULL
    AND national_transfer_class_name IN (
        'impoundment', 'impoundment_rcra', 'impoundment_other', 'landfill_other', 'landfill_rcra')
QUALIFY row_number() OVER (
    PARTITION BY national_transfer_class_name, national_facility_id, national_sector_code,
        national_substance_id
    ORDER BY reporting_year, line_id) = 1
