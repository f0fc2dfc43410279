SELECT
    CASE country WHEN 'AUS' THEN 'Australia' WHEN 'CAN' THEN 'Canada'
        WHEN 'USA' THEN 'United States of America' END AS country_name,
    generic_transfer_class_name, count(*) AS records,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY country) AS "percent"
FROM transfer_facts
WHERE generic_transfer_class_name IS NOT NULL
GROUP BY country, generic_transfer_class_name
