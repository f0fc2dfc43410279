-- uses: leading_spellings
SELECT row_number() OVER in_order AS national_substance_register_id, register,
    national_substance_id, national_substance_name,
    if(generic_substance_id IS NULL, NULL, count(generic_substance_id) OVER in_order)
        AS national_generic_substance_id,
    generic_substance_id, generic_substance_name, cas_number,
    generic_substance_id IS NOT NULL AND row_number() OVER (
        PARTITION BY generic_substance_id ORDER BY register, first_line_id) = 1 AS leads_generic
FROM leading_spellings
WINDOW in_order AS (ORDER BY national_substance_id, register)
