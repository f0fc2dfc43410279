SELECT line_id, reporting_year,
    nullif(national_facility_id, '') AS national_facility_id,
    national_sector_code,
    nullif(national_substance_id, '') AS national_substance_id,
    nullif(national_substance_name, '') AS national_substance_name,
    nullif(national_transfer_class_name, '') AS national_transfer_class_name,
    transfer_amount_kg, reliability_score, nullif(cas_number, '') AS cas_number, country
FROM staged_records
