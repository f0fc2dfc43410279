-- uses: snowflake_normalise, transfer_class_keys, category_bridge
-- The rows of all 14 tables as JSON objects, whose first member is the key.
WITH candidates (table_name, priority, fields) AS (
    SELECT 'transfer_record', 0, to_json(t) FROM snowflake_normalise AS t
    UNION ALL SELECT 'facility', 0, to_json(t) FROM facility_keys AS t
    UNION ALL SELECT 'register_system', 0, to_json(struct_pack(register, country, classification))
    FROM registered_records
    UNION ALL SELECT 'national_sector', 0, to_json(struct_pack(
        national_sector_id, national_sector_code, national_sector_name, classification))
    FROM sector_keys
    UNION ALL SELECT 'generic_sector', 0, to_json(struct_pack(
        generic_sector_code, generic_sector_name))
    FROM sector_keys
    UNION ALL SELECT 'national_generic_sector', 0, to_json(struct_pack(
        national_generic_sector_id, national_sector_id, generic_sector_code))
    FROM sector_keys
    UNION ALL SELECT 'national_substance', 0, to_json(struct_pack(
        national_substance_register_id, national_substance_id, national_substance_name, register))
    FROM substance_keys
    UNION ALL SELECT 'national_generic_substance', 0, to_json(struct_pack(
        national_generic_substance_id, national_substance_register_id, generic_substance_id))
    FROM substance_keys
    UNION ALL SELECT 'generic_substance', 0, to_json(struct_pack(
        generic_substance_id, generic_substance_name, cas_number))
    FROM substance_keys WHERE leads_generic
    UNION ALL SELECT 'national_transfer_class', first_record_id, to_json(struct_pack(
        national_transfer_class_register_id, national_transfer_class_id,
        national_transfer_class_name, register, register_comment))
    FROM transfer_class_keys
    UNION ALL SELECT 'generic_transfer_class', first_record_id, to_json(struct_pack(
        generic_transfer_class_id, generic_transfer_class_name, hierarchy_name, generic_comment))
    FROM transfer_class_keys
    UNION ALL SELECT 'national_generic_transfer_class', first_record_id, to_json(struct_pack(
        national_generic_transfer_class_id, generic_transfer_class_id,
        national_transfer_class_register_id))
    FROM transfer_class_keys
    UNION ALL SELECT 'chemical_in_category', 0, to_json(struct_pack(
        chemical_in_category_cas, chemical_in_category_name))
    FROM category_bridge
    UNION ALL SELECT 'generic_substance_chemical_in_category', 0, to_json(struct_pack(
        generic_substance_chemical_in_category_id, chemical_in_category_cas, generic_substance_id))
    FROM category_bridge
)
SELECT table_name, json_keys(fields)[1] AS key_name,
    json_extract_string(fields, '$.*')[1] AS row_key, fields
FROM candidates
WHERE row_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY priority) = 1
