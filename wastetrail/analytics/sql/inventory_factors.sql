-- uses: weighed_records
SELECT generic_substance_id, generic_sector_code, generic_transfer_class_id,
    count(DISTINCT (country, national_facility_id)) AS facilities,
    count(DISTINCT country) AS countries, count(*) AS observations, avg(total) AS mean_kg,
    quantile_cont(total::DOUBLE, 0.5) AS median_kg, quantile_cont(total::DOUBLE, 0.95) AS p95_kg,
    sum(measured) / sum(total) AS measured_share
FROM (
    SELECT generic_substance_id, generic_sector_code, generic_transfer_class_id, country,
        national_facility_id, reporting_year, sum(kg) AS total,
        sum(if(reliability_score = 1, kg, 0)) AS measured
    FROM weighed_records
    WHERE COLUMNS('^generic_') IS NOT NULL
    GROUP BY ALL)
GROUP BY ALL
