SELECT country, reporting_year, national_facility_id, national_substance_id,
    national_transfer_class_name, make_timestamp(epoch_us(max(landed_at))) AS landed_at,
    count(*) FILTER (age = 1) AS version_rows,
    (sum(transfer_amount_kg::DECIMAL(28, 2)) FILTER (age = 1))::DOUBLE AS total_kg,
    count(*) FILTER (age > 1) AS superseded_rows
FROM (
    SELECT *, rank() OVER (
        PARTITION BY country, reporting_year, national_facility_id, national_substance_id,
            national_transfer_class_name
        ORDER BY landed_at DESC) AS age
    FROM staged_records)
GROUP BY ALL
