WITH main AS (
    SELECT country, national_facility_id, reporting_year, national_sector_code
    FROM staged_records
    WHERE national_sector_code IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY country, national_facility_id, reporting_year
        ORDER BY count(*) DESC, national_sector_code) = 1
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY country, national_facility_id ORDER BY reporting_year)
        - row_number() OVER (
            PARTITION BY country, national_facility_id, national_sector_code
            ORDER BY reporting_year) AS run
    FROM main
)
SELECT country, national_facility_id,
    row_number() OVER (facility ORDER BY min(reporting_year))::INT AS period_no,
    national_sector_code, min(reporting_year) AS first_year, max(reporting_year) AS last_year,
    count(*) AS reported_years, period_no = count(*) OVER facility AS is_current
FROM runs
GROUP BY country, national_facility_id, national_sector_code, run
WINDOW facility AS (PARTITION BY country, national_facility_id)
