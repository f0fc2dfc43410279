-- uses: exact_facts
SELECT country, generic_substance_name, count(*) AS years, max(reporting_year) AS last_year,
    exp(regr_slope(ln_kg, reporting_year)) AS yearly_factor,
    exp(regr_intercept(ln_kg, reporting_year)
        + regr_slope(ln_kg, reporting_year) * (max(reporting_year) + 1)) AS next_year_kg
FROM (
    SELECT country, generic_substance_name, reporting_year, ln(sum(kg)) AS ln_kg
    FROM exact_facts
    WHERE kg > 0 AND generic_substance_name IS NOT NULL
    GROUP BY ALL)
GROUP BY ALL
HAVING count(*) >= 5
