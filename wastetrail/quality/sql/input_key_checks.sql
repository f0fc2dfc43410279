WITH suspects (table_name, rule, key_value) AS (
    SELECT 'npi_transfers', 'duplicate', record_id::VARCHAR FROM npi_transfers
    UNION ALL
    SELECT 'npi_substances', 'duplicate', national_substance_id::VARCHAR FROM npi_substances
    UNION ALL
    SELECT 'class_crosswalk', 'duplicate', register || '|' || national_transfer_class_name
    FROM class_crosswalk
    UNION ALL
    SELECT 'npi_transfers', 'orphan', national_substance_id::VARCHAR
    FROM npi_transfers ANTI JOIN npi_substances USING (national_substance_id)
    UNION ALL
    SELECT 'npri_reports', 'orphan', national_transfer_class_name
    FROM npri_reports
    ANTI JOIN (FROM class_crosswalk WHERE register = 'NPRI') USING (national_transfer_class_name)
    UNION ALL
    SELECT 'category_members', 'orphan', generic_substance_id
    FROM category_members AS m
    ANTI JOIN substance_crosswalk AS x
        ON m.generic_substance_id IN (x.generic_substance_id, replace(x.cas_number, '-', ''))
)
SELECT *, count(*) AS affected_rows
FROM suspects
WHERE key_value IS NOT NULL
GROUP BY table_name, rule, key_value
HAVING rule = 'orphan' OR count(*) > 1
