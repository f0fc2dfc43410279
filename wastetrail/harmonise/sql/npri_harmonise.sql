-- uses: npri_kept_reports as canadian_rows, filled_sectors, npri_cas_repair, sector_vintage_mapping
SELECT reporting_year, national_facility_id,
    coalesce(mapped_code, filled_code) AS national_sector_code,
    national_substance_id, national_substance_name, national_transfer_class_name,
    if(abs(kg) % 0.01 = 0.005, round(kg * 0.5, 2) * 2, round(kg, 2))::DOUBLE AS transfer_amount_kg,
    reliability_score, cas_number, 'CAN' AS country
FROM canadian_rows
JOIN filled_sectors USING (national_facility_id, reporting_year)
JOIN npri_cas_repair USING (national_substance_id)
LEFT JOIN sector_vintage_mapping ON classification = 'CAN_NAICS' AND code = filled_code
WHERE filled_code <> 0
