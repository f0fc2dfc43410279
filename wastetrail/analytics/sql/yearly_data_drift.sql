WITH sizes AS (
    SELECT country, reporting_year, count(*) AS records FROM transfer_facts GROUP BY ALL
), pairs AS (
    SELECT this.*, prior.records AS previous_records
    FROM sizes AS this JOIN sizes AS prior USING (country)
    WHERE prior.reporting_year = this.reporting_year - 1
), seen AS (
    SELECT country, reporting_year AS year,
        unnest(['generic_transfer_class_name', 'generic_substance_name', 'generic_sector_name',
            'reliability_score']) AS feature,
        unnest([generic_transfer_class_name, generic_substance_name, generic_sector_name,
            reliability_score::VARCHAR]) AS value
    FROM transfer_facts
), counts AS (
    SELECT feature, pairs.*, value, count(*) FILTER (year = reporting_year) AS late,
        count(*) FILTER (year < reporting_year) AS early
    FROM pairs JOIN seen USING (country)
    WHERE reporting_year - year IN (0, 1)
    GROUP BY ALL
)
SELECT feature, country, reporting_year, records, previous_records,
    sum(abs(late / records - early / previous_records)) / 2 AS distance,
    count(*) FILTER (early = 0) AS new_values, count(*) FILTER (late = 0) AS lost_values
FROM counts
GROUP BY ALL
