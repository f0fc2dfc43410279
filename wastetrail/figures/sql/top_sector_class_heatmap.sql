-- uses: exact_facts, top_sectors
WITH taken AS (
    FROM exact_facts SEMI JOIN top_sectors USING (generic_sector_name)
    WHERE generic_transfer_class_name IS NOT NULL
)
SELECT generic_sector_name, generic_transfer_class_name, sum(kg)::DOUBLE AS total_kg,
    CASE WHEN sum(kg) > 0 THEN ln(sum(kg)) END AS ln_kg
FROM (
    FROM (SELECT DISTINCT generic_sector_name FROM taken),
        (SELECT DISTINCT generic_transfer_class_name FROM taken))
LEFT JOIN taken USING (generic_sector_name, generic_transfer_class_name)
GROUP BY ALL
