-- uses: registered_records, sector_concordance_clean, divisions
WITH votes AS (
    SELECT classification, national_sector_code, national_sector_name, division,
        count(*) AS links, min(isic_code) AS isic_code, min(line_no) AS line_no
    FROM (
        SELECT DISTINCT classification, national_sector_code
        FROM registered_records
        WHERE national_sector_code IS NOT NULL)
    LEFT JOIN sector_concordance_clean USING (classification, national_sector_code)
    GROUP BY ALL
), names AS (
    SELECT classification, national_sector_code,
        row_number() OVER (
            PARTITION BY classification, national_sector_code
            ORDER BY min(isic_code), min(line_no))::INT AS match_rank,
        national_sector_name,
        first(division ORDER BY links DESC, division) FILTER (national_sector_name IS NOT NULL)
            AS generic_sector_code
    FROM votes
    GROUP BY classification, national_sector_code, national_sector_name
)
SELECT names.*, generic_sector_name FROM names LEFT JOIN divisions USING (generic_sector_code)
