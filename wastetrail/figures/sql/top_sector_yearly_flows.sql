-- uses: exact_facts, top_sectors
WITH taken AS (FROM exact_facts SEMI JOIN top_sectors USING (generic_sector_name))
SELECT reporting_year, generic_sector_name, sum(kg)::DOUBLE AS total_kg
FROM (
    SELECT reporting_year, generic_sector_name
    FROM (SELECT DISTINCT reporting_year FROM taken), top_sectors)
LEFT JOIN taken USING (reporting_year, generic_sector_name)
GROUP BY ALL
