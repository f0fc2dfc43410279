-- uses: configured_places, tri_header_audit
SELECT file_id, column_name, kind, coalesce(found_position, place) AS place
FROM configured_places LEFT JOIN tri_header_audit USING (file_id, column_name)
