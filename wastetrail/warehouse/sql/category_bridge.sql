-- uses: substance_keys
SELECT DISTINCT
    dense_rank() OVER (ORDER BY chemical_in_category_cas, generic_substance_id)
        AS generic_substance_chemical_in_category_id,
    chemical_in_category_cas, generic_substance_id,
    first_value(chemical_in_category_name) OVER (
        PARTITION BY chemical_in_category_cas ORDER BY line_no) AS chemical_in_category_name
FROM category_members SEMI JOIN substance_keys USING (generic_substance_id)
WHERE chemical_in_category_cas IS NOT NULL
