-- uses: tri_yearly_totals
WITH substances AS (
    SELECT DISTINCT ON (national_substance_id)
        national_substance_id, reporting_year AS first_year, national_substance_name AS lookup_name
    FROM tri_yearly_totals
    ORDER BY national_substance_id, first_year, lookup_name
)
SELECT DISTINCT ON (national_substance_id) substances.*,
    CASE WHEN alt_id_type = '22' AND alt_id = national_substance_id THEN 'id'
        WHEN entry_no IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by,
    cas_number
FROM substances
LEFT JOIN substance_registry
    ON (alt_id_type = '22' AND alt_id = national_substance_id) OR substance_name = lookup_name
ORDER BY national_substance_id, matched_by, entry_no
