-- uses: records_conformed
WITH gaps AS (
    SELECT *, 'sector' AS dimension, national_sector_code::VARCHAR AS national_value
    FROM records_conformed WHERE generic_sector_code IS NULL
    UNION ALL
    SELECT *, 'class', national_transfer_class_name
    FROM records_conformed WHERE generic_transfer_class_id IS NULL
    UNION ALL
    SELECT *, 'substance', national_substance_id
    FROM records_conformed WHERE generic_substance_id IS NULL
)
SELECT register, dimension, national_value, count(*) AS records,
    count(DISTINCT national_facility_id) AS facilities,
    coalesce(sum(transfer_amount_kg::DECIMAL(28, 2)), 0)::DOUBLE AS total_kg,
    min(reporting_year) AS first_year, max(reporting_year) AS last_year
FROM gaps
GROUP BY ALL
