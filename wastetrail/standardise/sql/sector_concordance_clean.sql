SELECT line_no, classification,
    try_cast(regexp_replace(from_code, '\D', '', 'g') AS INT) AS national_sector_code,
    upper(title[:1]) || lower(title[2:]) AS national_sector_name,
    try_cast(regexp_replace(to_code, '\D', '', 'g') AS INT) AS isic_code,
    if(isic_code BETWEEN 1000 AND 9999, isic_code // 100, left(isic_code::VARCHAR, 1)::INT)
        AS division
FROM (SELECT *, regexp_replace(from_title, '^\s+|\s+$', '', 'g') AS title FROM sector_concordance)
WHERE kind = 'isic' AND national_sector_code > 0 AND isic_code > 0
