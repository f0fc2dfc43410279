-- uses: exact_facts
SELECT country, generic_substance_name, generic_sector_name,
    row_number() OVER (
        same_case ORDER BY count(*) DESC, sum(kg) DESC, generic_transfer_class_name)::INT
        AS scenario_rank,
    generic_transfer_class_name, count(*) AS records, sum(kg)::DOUBLE AS total_kg,
    count(*) / sum(count(*)) OVER same_case AS probability,
    sum(kg * reliability_score) / sum(kg) FILTER (reliability_score <> 0) AS mean_reliability
FROM exact_facts
WHERE kg > 0 AND fully_named
GROUP BY country, generic_substance_name, generic_sector_name, generic_transfer_class_name
WINDOW same_case AS (PARTITION BY country, generic_substance_name, generic_sector_name)
QUALIFY scenario_rank <= 3
