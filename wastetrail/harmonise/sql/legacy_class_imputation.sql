-- uses: retired_records as targets, legacy_class_evidence as evidence, closest_classes
SELECT line_id, reporting_year, national_facility_id, national_sector_code, national_substance_id,
    transfer_amount_kg, evidence_level, imputed_class
FROM targets
LEFT JOIN closest_classes USING (national_facility_id, national_sector_code, national_substance_id)
