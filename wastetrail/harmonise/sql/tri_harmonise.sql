-- uses: tri_retired_totals as targets, tri_evidence_totals as evidence, closest_classes
-- uses: tri_current_totals, tri_cas_resolution
SELECT reporting_year, national_facility_id, national_sector_code, national_substance_id,
    national_substance_name,
    coalesce(nullif(totals.national_transfer_class_name, 'landfill_or_impoundment'), imputed_class)
        AS national_transfer_class_name,
    transfer_amount_kg, reliability_score, cas_number, 'USA' AS country
FROM tri_current_totals AS totals
LEFT JOIN closest_classes USING (national_facility_id, national_sector_code, national_substance_id)
JOIN tri_cas_resolution USING (national_substance_id)
WHERE totals.national_transfer_class_name <> 'landfill_or_impoundment' OR imputed_class IS NOT NULL
