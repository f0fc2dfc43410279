-- uses: row_verdicts, records_conformed
SELECT reporting_year, transfer_amount_kg, reliability_score,
    class.fields ->> 'generic_transfer_class_name' AS generic_transfer_class_name,
    substance.fields ->> 'generic_substance_name' AS generic_substance_name,
    sector.fields ->> 'generic_sector_name' AS generic_sector_name,
    country
FROM records_conformed
JOIN row_verdicts AS record
    ON record.table_name = 'transfer_record' AND record.row_key = transfer_record_id::VARCHAR
JOIN row_verdicts AS pairing ON pairing.table_name = 'national_generic_transfer_class'
    AND pairing.row_key = national_generic_transfer_class_id::VARCHAR
JOIN row_verdicts AS class ON class.table_name = 'generic_transfer_class'
    AND class.row_key = (pairing.fields ->> 'generic_transfer_class_id')
JOIN row_verdicts AS substance
    ON substance.table_name = 'generic_substance' AND substance.row_key = generic_substance_id
JOIN row_verdicts AS sector
    ON sector.table_name = 'generic_sector' AND sector.row_key = generic_sector_code::VARCHAR
WHERE record.verdict = 'loaded'
