SELECT time_bucket(INTERVAL 7 DAYS, landed, TIMESTAMP '1970-01-01') AS window_start,
    count(*) AS report_rows, count(*) FILTER (year(landed) > reporting_year + 1) AS late_rows,
    count(*) FILTER (national_facility_id || reporting_year || national_sector_code
        || national_substance_id || national_substance_name IS NULL) AS incomplete_rows,
    min(reporting_year) AS oldest_year
FROM (SELECT *, make_timestamp(epoch_us(landed_at)) AS landed FROM tri_reports)
GROUP BY ALL
