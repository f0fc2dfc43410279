SELECT *, string_split(request_key, '/')[-1] AS file_name
FROM landed_files
WHERE http_status = 200
QUALIFY row_number() OVER (
    PARTITION BY source, request_key ORDER BY fetched_at DESC, file_id DESC) = 1
