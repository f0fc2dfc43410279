WITH wanted AS (
    SELECT cas_number,
        unnest(['structure_by_rn', 'structure_by_registry_id', 'structure_details']) AS source,
        unnest([
            'compound/xref/RN/' || cas_number || '/property/CanonicalSMILES/JSON',
            'compound/xref/RegistryID/' || cas_number || '/property/CanonicalSMILES/JSON',
            'rn/equals/' || cas_number || '?data=smiles']) AS request_path,
        count(*) AS records
    FROM staged_records
    WHERE cas_number IS NOT NULL
    GROUP BY cas_number
)
SELECT *
FROM wanted
WHERE NOT EXISTS (
        FROM landed_files
        WHERE source = wanted.source AND request_key = cas_number AND http_status IN (200, 404))
    AND (source <> 'structure_by_registry_id' OR cas_number IN (
        SELECT request_key FROM landed_files WHERE source = 'structure_by_rn'
        GROUP BY ALL HAVING bool_or(http_status = 404) AND NOT bool_or(http_status = 200)))
