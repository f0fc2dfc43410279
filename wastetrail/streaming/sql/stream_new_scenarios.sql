SELECT country, national_substance_id, national_sector_code, national_transfer_class_name, line_id,
    make_timestamp(epoch_us(landed_at)) AS landed_at, reporting_year, national_facility_id,
    count(*) OVER scenario AS records
FROM staged_records
WHERE transfer_amount_kg > 0 AND national_sector_code IS NOT NULL
    AND national_transfer_class_name IS NOT NULL
WINDOW scenario AS (
    PARTITION BY country, national_substance_id, national_sector_code, national_transfer_class_name)
QUALIFY row_number() OVER (scenario ORDER BY landed_at, line_id) = 1
