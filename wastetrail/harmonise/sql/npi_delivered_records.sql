-- uses: npi_screened_transfers
SELECT delivery_no, record_id, reporting_year, national_facility_id, national_sector_code,
    national_substance_id::VARCHAR AS national_substance_id, national_substance_name,
    national_transfer_class_name,
    if(abs(kg) % 0.01 = 0.005, round(kg * 0.5, 2) * 2, round(kg, 2))::DOUBLE AS transfer_amount_kg,
    coalesce(
        list_max([[3, 4, 1, 2, 4][digit::INT] FOR digit IN regexp_extract_all(basis, '\d')]),
        0) AS reliability_score,
    cas_number, 'AUS' AS country
FROM (SELECT *, transfer_amount_kg::VARCHAR::DECIMAL(30, 12) AS kg FROM npi_screened_transfers)
JOIN npi_substances USING (national_substance_id)
WHERE fate = 'kept'
