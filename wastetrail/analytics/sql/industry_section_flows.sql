-- uses: weighed_records, divisions
SELECT country, reporting_year, section, generic_transfer_class_id, count(*) AS records,
    sum(kg)::DOUBLE AS total_kg,
    sum(kg) / sum(sum(kg)) OVER (PARTITION BY country, reporting_year, section) AS share
FROM weighed_records LEFT JOIN divisions USING (generic_sector_code)
GROUP BY 1, 2, 3, 4
