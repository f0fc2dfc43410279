-- uses: weighed_records
SELECT generic_substance_id, reporting_year, row_number() OVER ranked::INT AS facility_rank,
    country, national_facility_id, sum(kg)::DOUBLE AS total_kg,
    sum(kg) / sum(sum(kg)) OVER flow AS share,
    sum(sum(kg)) OVER ranked / sum(sum(kg)) OVER flow AS cumulative_share
FROM weighed_records
WHERE generic_substance_id IS NOT NULL
GROUP BY generic_substance_id, reporting_year, country, national_facility_id
WINDOW flow AS (PARTITION BY generic_substance_id, reporting_year),
    ranked AS (
        PARTITION BY generic_substance_id, reporting_year
        ORDER BY sum(kg) DESC, country, national_facility_id)
QUALIFY facility_rank <= 5
