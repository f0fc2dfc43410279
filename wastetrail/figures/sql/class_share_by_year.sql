SELECT generic_transfer_class_name,
    max(share) FILTER (reporting_year = 1987) AS percent_1987,
    max(share) FILTER (reporting_year = 2005) AS percent_2005,
    max(share) FILTER (reporting_year = 2019) AS percent_2019
FROM (
    SELECT generic_transfer_class_name, reporting_year,
        round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY reporting_year), 0) / 100
            AS share
    FROM transfer_facts
    WHERE reporting_year IN (1987, 2005, 2019) AND generic_transfer_class_name IS NOT NULL
    GROUP BY generic_transfer_class_name, reporting_year)
GROUP BY ALL
