-- uses: sector_standardise
SELECT row_number() OVER in_order AS national_sector_id, national_sector_code, classification,
    national_sector_name,
    if(generic_sector_code IS NULL, NULL, count(generic_sector_code) OVER in_order)
        AS national_generic_sector_id,
    generic_sector_code, generic_sector_name
FROM sector_standardise
WHERE match_rank = 1
WINDOW in_order AS (ORDER BY national_sector_code, classification)
