-- uses: latest_replies, structure_lookup
SELECT details.*, details.smiles = structure_lookup.smiles AS agrees
FROM (
    SELECT cas_number, http_status, reply ->> '$.results[0].structureDetails.s' AS smiles
    FROM latest_replies
    WHERE source = 'structure_details') AS details
LEFT JOIN structure_lookup USING (cas_number)
