WITH judged AS (
    SELECT *, transfer_amount_kg::DECIMAL(24, 3) AS kg, count(*) OVER series AS series_rows,
        median(transfer_amount_kg::DECIMAL(24, 3)) OVER series AS middle
    FROM staged_records
    WHERE transfer_amount_kg > 0 AND national_transfer_class_name IS NOT NULL
    WINDOW series AS (
        PARTITION BY country, national_facility_id, national_substance_id,
            national_transfer_class_name)
)
SELECT line_id, country, national_facility_id, reporting_year, transfer_amount_kg, series_rows,
    middle::DOUBLE AS median_kg, kg / middle AS ratio, if(kg > middle, 'high', 'low') AS direction
FROM judged
WHERE series_rows >= 5 AND (kg >= middle * 100 OR kg * 100 <= middle)
