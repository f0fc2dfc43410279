-- uses: tri_cas_resolution, substance_standardise
SELECT lookup, lookup_value, 'substance/' || head || lookup_value || tail AS request_path,
    count(*) AS substances
FROM (
    SELECT 'id' AS lookup, national_substance_id AS lookup_value, 'alt_id/' AS head,
        '/alt_id_type/22?qualifier=exact' AS tail
    FROM tri_cas_resolution WHERE matched_by = 'none'
    UNION ALL
    SELECT 'name', lookup_name, 'name/', '?excludeSynonyms=true'
    FROM tri_cas_resolution WHERE matched_by = 'none'
    UNION ALL
    SELECT 'cas', cas_number, 'cas/', '?qualifier=exact'
    FROM substance_standardise ANTI JOIN substance_registry USING (cas_number)
    WHERE generic_substance_name IS NULL AND cas_number IS NOT NULL
)
GROUP BY ALL
