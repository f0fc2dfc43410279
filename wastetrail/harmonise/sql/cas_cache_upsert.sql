-- uses: tri_cas_resolution
WITH cache AS (
    SELECT DISTINCT ON (national_substance_id) national_substance_id, cas_number, line_id
    FROM staged_records
    WHERE country = 'USA'
    ORDER BY national_substance_id, line_id
)
SELECT national_substance_id, coalesce(cache.cas_number, incoming.cas_number) AS cas_number,
    CASE WHEN line_id IS NULL THEN 'inserted'
        WHEN cache.cas_number IS NULL AND incoming.cas_number IS NOT NULL THEN 'filled'
        ELSE 'kept' END AS action,
    coalesce(cache.cas_number <> incoming.cas_number, false) AS conflict
FROM cache FULL JOIN tri_cas_resolution AS incoming USING (national_substance_id)
