-- uses: latest_replies
SELECT asked.cas_number, answer.source AS answered_by,
    answer.reply ->> '$.PropertyTable.Properties[0].CanonicalSMILES' AS smiles
FROM latest_replies AS asked
LEFT JOIN latest_replies AS answer
    ON answer.cas_number = asked.cas_number
    AND answer.http_status = 200
    AND answer.source = CASE asked.http_status
        WHEN 200 THEN 'structure_by_rn' WHEN 404 THEN 'structure_by_registry_id' END
WHERE asked.source = 'structure_by_rn'
