-- Backfills the rows of "canadian_rows", which the user of this defines.
WITH codes AS (
    SELECT national_facility_id, reporting_year, coalesce(national_sector_code, 0) AS reported_code,
        count(*) AS report_rows
    FROM canadian_rows
    GROUP BY ALL
), filled AS (
    SELECT national_facility_id, reporting_year, reported_code,
        coalesce(nullif(reported_code, 0), (
            SELECT known.reported_code FROM codes AS known
            WHERE known.national_facility_id = codes.national_facility_id
                AND known.reported_code <> 0
            ORDER BY known.reporting_year DESC, known.reported_code LIMIT 1), 0) AS filled_code,
        report_rows
    FROM codes
)
SELECT *,
    count(nullif(filled_code, 0)) OVER (PARTITION BY national_facility_id, reporting_year)::INT
        AS fan_out
FROM filled
