-- uses: extracted_tri_reports as tri_reports, extracted_tri_fields as tri_filled_fields
-- uses: npri_files_extract as npri_reports
-- uses: npi_payload_extract as npi_transfers, extracted_npi_substances as npi_substances
-- uses: common_records as staged_records, flat_fact_export
SELECT * FROM flat_fact_export
