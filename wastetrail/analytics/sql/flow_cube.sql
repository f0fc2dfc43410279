-- uses: exact_facts
SELECT
    grouping(country, reporting_year, generic_transfer_class_name, generic_sector_name)::INT
        AS rollup_mask,
    country, reporting_year, generic_transfer_class_name, generic_sector_name, count(*) AS records,
    sum(kg)::DOUBLE AS total_kg, count(DISTINCT generic_substance_name) AS substances,
    avg(reliability_score) AS mean_score
FROM exact_facts
GROUP BY CUBE (country, reporting_year, generic_transfer_class_name, generic_sector_name)
HAVING count(*) > 0
