-- uses: npi_payloads
SELECT DISTINCT try_cast(record ->> 'national_substance_id' AS BIGINT) AS national_substance_id,
    record ->> 'national_substance_name' AS national_substance_name,
    record ->> 'cas_number' AS cas_number
FROM (SELECT unnest(records) AS record FROM npi_payloads WHERE source = 'npi_substances')
