-- uses: weighed_records
WITH main AS (
    SELECT country, national_facility_id, national_substance_id, reporting_year,
        generic_transfer_class_id AS class
    FROM weighed_records
    WHERE class IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
    QUALIFY row_number() OVER (
        PARTITION BY country, national_facility_id, national_substance_id, reporting_year
        ORDER BY sum(kg) DESC, class) = 1
)
SELECT country, a.class AS from_class_id, b.class AS to_class_id, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY country, a.class) AS probability
FROM main AS a JOIN main AS b USING (country, national_facility_id, national_substance_id)
WHERE b.reporting_year = a.reporting_year + 1
GROUP BY 1, 2, 3
