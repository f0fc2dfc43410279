-- uses: tri_transfers, npri_screened_reports, npi_screened_transfers
WITH fates (register, fate) AS (
    SELECT 'TRI', CASE
        WHEN NOT used THEN 'unused_file'
        WHEN national_substance_id IN ('TRD SECRT', 'MIXTURE') THEN 'excluded_substance'
        WHEN row_no NOT IN (SELECT row_no FROM tri_transfers) THEN 'no_amount'
        WHEN national_facility_id || reporting_year || national_sector_code
            || national_substance_id || national_substance_name IS NULL THEN 'null_key'
        WHEN lower(units) IN ('pounds', 'grams') THEN 'kept'
        ELSE 'quarantined' END
    FROM tri_numbered_reports JOIN tri_file_inventory USING (source_file)
    UNION ALL
    SELECT 'NPRI', if(fate = 'kept' AND national_facility_id NOT IN (
        SELECT national_facility_id FROM npri_screened_reports
        WHERE fate = 'kept' AND national_sector_code <> 0), 'no_sector', fate)
    FROM npri_screened_reports
    UNION ALL
    SELECT 'NPI', if(fate = 'kept' AND NOT EXISTS (
        FROM npi_substances WHERE national_substance_id = t.national_substance_id),
        'unknown_substance', fate)
    FROM npi_screened_transfers AS t
)
SELECT *, count(*) AS raw_rows FROM fates GROUP BY ALL
