-- uses: npri_kept_reports, npri_harmonise
SELECT reporting_year, count(*) AS reports,
    count(*) FILTER (national_facility_id NOT IN (SELECT national_facility_id FROM npri_harmonise))
        AS reports_without_sector,
    coalesce(max(harmonised), 0) - reports + reports_without_sector AS rows_added,
    coalesce(max(harmonised), 0) AS records
FROM npri_kept_reports
LEFT JOIN (SELECT reporting_year, count(*) AS harmonised FROM npri_harmonise GROUP BY ALL)
    USING (reporting_year)
GROUP BY reporting_year
