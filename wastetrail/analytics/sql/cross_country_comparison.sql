-- uses: exact_facts
WITH yearly AS (
    SELECT generic_substance_name, reporting_year, country, sum(kg) AS total,
        sum(if(generic_transfer_class_name = 'Recycling', kg, 0)) AS recycled
    FROM exact_facts
    WHERE kg > 0
    GROUP BY ALL
)
SELECT generic_substance_name, a.country AS country_a, b.country AS country_b,
    count(*) AS shared_years, sum(a.total)::DOUBLE AS kg_a, sum(b.total)::DOUBLE AS kg_b,
    sum(a.recycled) / sum(a.total) AS recycled_share_a,
    sum(b.recycled) / sum(b.total) AS recycled_share_b
FROM yearly AS a JOIN yearly AS b USING (generic_substance_name, reporting_year)
WHERE a.country < b.country
GROUP BY ALL
