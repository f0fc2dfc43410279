-- uses: registered_records, sector_standardise, leading_classes, leading_spellings
SELECT row_number() OVER (ORDER BY country, line_id) AS transfer_record_id, line_id, country,
    r.register, r.classification, reporting_year, national_facility_id, r.national_sector_code,
    r.national_substance_id, r.national_transfer_class_name, transfer_amount_kg, reliability_score,
    generic_sector_code, national_generic_transfer_class_id, generic_transfer_class_id,
    generic_substance_id
FROM registered_records AS r
LEFT JOIN (FROM sector_standardise WHERE match_rank = 1)
    USING (classification, national_sector_code)
LEFT JOIN leading_spellings USING (register, national_substance_id)
LEFT JOIN leading_classes AS c ON c.register = r.register
    AND c.national_transfer_class_name IS NOT DISTINCT FROM r.national_transfer_class_name
