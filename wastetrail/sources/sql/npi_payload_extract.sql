-- uses: npi_payloads
SELECT file_id, record_no,
    try_cast(record ->> 'record_id' AS BIGINT) AS record_id,
    record ->> 'report_period' AS report_period,
    record ->> 'national_facility_id' AS national_facility_id,
    try_cast(record ->> 'national_sector_code' AS INT) AS national_sector_code,
    try_cast(record ->> 'national_substance_id' AS BIGINT) AS national_substance_id,
    record ->> 'national_transfer_class_name' AS national_transfer_class_name,
    try_cast(record ->> 'transfer_amount_kg' AS DOUBLE) AS transfer_amount_kg,
    record ->> 'basis' AS basis
FROM (
    SELECT file_id, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM npi_payloads
    WHERE source = 'npi_transfers')
