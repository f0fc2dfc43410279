-- uses: latest_downloads, tri_file_lines, npri_file_records, npi_payloads
WITH counted (file_id, rows_written, rows_quarantined) AS (
    SELECT file_id,
        count(*) FILTER (line_no > 1 AND fields <> [''] AND len(fields) <= width),
        count(*) FILTER (line_no > 1 AND len(fields) > width)
    FROM tri_file_lines GROUP BY file_id
    UNION ALL
    SELECT file_id, count(*) FILTER (len(fields) <= 16), count(*) FILTER (len(fields) > 16)
    FROM npri_file_records GROUP BY file_id
    UNION ALL
    SELECT file_id, len(records), 0 FROM npi_payloads
)
SELECT source, request_key, attempts, file_id,
    CASE
        WHEN file_id IS NULL THEN 'failed'
        WHEN source = 'tri_file' AND counted.rows_written IS NULL THEN 'skipped'
        WHEN content IS NULL OR (source LIKE 'npi%' AND counted.rows_written IS NULL)
            THEN 'unreadable'
        ELSE 'extracted'
    END AS outcome,
    coalesce(counted.rows_written, 0) AS rows_written,
    coalesce(counted.rows_quarantined, 0) AS rows_quarantined
FROM (SELECT source, request_key, count(*) AS attempts FROM landed_files GROUP BY ALL)
LEFT JOIN latest_downloads USING (source, request_key)
LEFT JOIN counted USING (file_id)
WHERE source IN ('tri_file', 'npri_file', 'npi_transfers', 'npi_substances')
