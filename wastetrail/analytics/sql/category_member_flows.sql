-- uses: weighed_records, category_bridge
WITH sources AS (
    SELECT chemical_in_category_cas, generic_substance_id FROM category_bridge
    UNION
    SELECT chemical_in_category_cas, replace(chemical_in_category_cas, '-', '') FROM category_bridge
)
SELECT chemical_in_category_cas, reporting_year,
    sum(if(direct, kg, 0))::DOUBLE AS direct_kg, sum(if(direct, 0, kg))::DOUBLE AS group_kg,
    count(DISTINCT generic_substance_id) FILTER (NOT direct) AS reporting_groups
FROM (
    SELECT *, generic_substance_id = replace(chemical_in_category_cas, '-', '') AS direct
    FROM sources)
JOIN weighed_records USING (generic_substance_id)
GROUP BY ALL
