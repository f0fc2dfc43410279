-- uses: exact_facts
SELECT row_number() OVER (ORDER BY sum(kg) DESC, generic_sector_name)::INT AS sector_rank,
    generic_sector_name, sum(kg)::DOUBLE AS total_kg,
    CASE WHEN sum(kg) < 1000 THEN format('{}', trunc(sum(kg))::BIGINT)
        WHEN sum(kg) < 1000000 THEN format('{} k', trunc(sum(kg))::BIGINT // 1000)
        ELSE format('{:,} m', trunc(sum(kg))::BIGINT // 1000000) END AS total_label
FROM exact_facts
WHERE generic_sector_name IS NOT NULL
GROUP BY generic_sector_name
QUALIFY sector_rank <= 10
