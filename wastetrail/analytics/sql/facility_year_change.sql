SELECT * EXCLUDE (kg), kg::DOUBLE AS total_kg, lag(reporting_year) OVER by_year AS previous_year,
    lag(kg::DOUBLE) OVER by_year AS previous_kg, (kg - lag(kg) OVER by_year)::DOUBLE AS change_kg,
    CASE WHEN previous_year IS NULL THEN 'first'
        WHEN previous_year + 1 = reporting_year THEN 'continued' ELSE 'resumed' END AS status
FROM (
    SELECT country, national_facility_id, national_substance_id, reporting_year,
        sum(transfer_amount_kg::DECIMAL(28, 2)) AS kg
    FROM staged_records
    GROUP BY ALL)
WHERE kg IS NOT NULL
WINDOW by_year AS (
    PARTITION BY country, national_facility_id, national_substance_id ORDER BY reporting_year)
