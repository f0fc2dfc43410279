-- uses: chained_codes, sector_vintage_mapping
WITH uses (classification, code, year) AS (
    SELECT 'USA_NAICS', national_sector_code, reporting_year FROM tri_reports
    UNION ALL
    SELECT 'CAN_NAICS', national_sector_code, reporting_year FROM npri_reports
), newest AS (
    SELECT classification, code,
        first(if(code_2017 = 0, code, code_2017) ORDER BY edition DESC, line_no) AS newest_reading
    FROM chained_codes
    GROUP BY ALL
)
SELECT classification, code, count(*) AS report_rows, min(year) AS first_year,
    max(year) AS last_year, mapped_code AS oldest_reading, newest_reading
FROM uses
JOIN sector_vintage_mapping USING (classification, code)
JOIN newest USING (classification, code)
WHERE mapped_code <> newest_reading
GROUP BY ALL
