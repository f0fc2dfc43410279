-- uses: exact_facts
SELECT generic_substance_name, reporting_year, step, from_node, to_node,
    sum(kg)::DOUBLE AS total_kg, sum(kg) / max(year_kg) AS share
FROM (
    SELECT *, unnest([1, 2]) AS step,
        unnest([generic_sector_name, generic_transfer_class_name]) AS from_node,
        unnest([generic_transfer_class_name, coalesce(tier, 'Unknown')]) AS to_node,
        sum(kg) OVER (PARTITION BY generic_substance_name, reporting_year) AS year_kg
    FROM exact_facts
    WHERE kg > 0 AND fully_named)
GROUP BY ALL
