-- uses: records_conformed, substance_keys, sector_keys, facility_keys
SELECT transfer_record_id, reporting_year, national_generic_substance_id,
    national_facility_and_generic_sector_id, national_generic_transfer_class_id,
    transfer_amount_kg, reliability_score
FROM records_conformed
LEFT JOIN substance_keys USING (register, national_substance_id)
LEFT JOIN sector_keys USING (classification, national_sector_code)
LEFT JOIN facility_keys USING (national_facility_id, national_generic_sector_id)
