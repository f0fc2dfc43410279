SELECT line_id, min(line_id) OVER equal AS kept_line_id, count(*) OVER equal AS copies, country,
    reporting_year, transfer_amount_kg
FROM staged_records
WINDOW equal AS (
    PARTITION BY country, reporting_year, national_facility_id, national_sector_code,
        national_substance_id, national_substance_name, national_transfer_class_name,
        transfer_amount_kg, reliability_score, cas_number)
QUALIFY line_id > kept_line_id
