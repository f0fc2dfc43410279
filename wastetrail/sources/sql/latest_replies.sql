SELECT source, request_key AS cas_number, http_status,
    CASE WHEN http_status = 200 THEN try_cast(try(decode(content)) AS JSON) END AS reply
FROM landed_files
WHERE source LIKE 'structure%'
QUALIFY row_number() OVER (
    PARTITION BY source, request_key ORDER BY fetched_at DESC, file_id DESC) = 1
