-- uses: exact_facts
WITH grid AS (
    SELECT reporting_year,
        unnest(['Hydrochloric acid', 'Carbonic dichloride', '2-Butanone', 'Carbon monoxide',
            'Ethanol, 2-(2-methoxyethoxy)-', 'Methane, dichlorofluoro-']) AS generic_substance_name
    FROM (SELECT DISTINCT reporting_year FROM transfer_facts)
)
SELECT generic_substance_name,
    CASE generic_substance_name WHEN 'Ethanol, 2-(2-methoxyethoxy)-' THEN 'Methyl carbitol'
        WHEN 'Methane, dichlorofluoro-' THEN 'Dichlorofluoromethane'
        ELSE generic_substance_name END AS chart_title,
    reporting_year,
    sum(if(country = 'AUS', kg, 0))::DOUBLE AS australia_kg,
    sum(if(country = 'CAN', kg, 0))::DOUBLE AS canada_kg,
    sum(if(country = 'USA', kg, 0))::DOUBLE AS usa_kg
FROM grid LEFT JOIN exact_facts USING (reporting_year, generic_substance_name)
GROUP BY ALL
