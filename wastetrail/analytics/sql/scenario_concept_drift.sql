-- uses: exact_facts
WITH counts AS (
    SELECT generic_substance_name, generic_sector_name, generic_transfer_class_name AS class,
        count(*) FILTER (reporting_year BETWEEN 2010 AND 2014) AS early,
        count(*) FILTER (reporting_year BETWEEN 2015 AND 2019) AS late
    FROM exact_facts
    WHERE fully_named
    GROUP BY ALL
), cases AS (
    SELECT generic_substance_name, generic_sector_name, sum(early)::BIGINT AS early_records,
        sum(late)::BIGINT AS late_records
    FROM counts
    GROUP BY ALL
)
SELECT cases.*, first(class ORDER BY early DESC, class) AS early_class,
    first(class ORDER BY late DESC, class) AS late_class,
    sum(abs(early / early_records - late / late_records)) / 2 AS distance
FROM cases JOIN counts USING (generic_substance_name, generic_sector_name)
WHERE early_records > 0 AND late_records > 0
GROUP BY ALL
