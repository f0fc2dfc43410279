-- uses: latest_downloads
SELECT file_id, source, json_extract(payload, '$.result.records[*]') AS records
FROM (
    SELECT *, try_cast(try(decode(content)) AS JSON) AS payload
    FROM latest_downloads
    WHERE source IN ('npi_transfers', 'npi_substances'))
WHERE json_type(payload, '$.result.records') = 'ARRAY'
