SELECT try_cast(from_code AS INT) AS generic_sector_code, from_title AS generic_sector_name,
    to_code AS section
FROM sector_concordance
WHERE kind = 'division'
QUALIFY row_number() OVER (PARTITION BY generic_sector_code ORDER BY line_no) = 1
