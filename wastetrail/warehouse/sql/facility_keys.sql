-- uses: registered_records, sector_keys
SELECT row_number() OVER (ORDER BY national_facility_id, national_generic_sector_id)
        AS national_facility_and_generic_sector_id,
    national_facility_id, national_generic_sector_id
FROM registered_records JOIN sector_keys USING (classification, national_sector_code)
WHERE national_generic_sector_id IS NOT NULL
GROUP BY national_facility_id, national_generic_sector_id
