-- uses: registered_records
WITH spellings AS (
    SELECT register, national_substance_id, national_substance_name, cas_number AS reported_cas,
        min(line_id) AS first_line_id
    FROM registered_records
    GROUP BY ALL
), matched AS (
    SELECT s.*, if(x.generic_substance_name IS NULL, reported_cas, x.cas_number) AS cas_number,
        x.generic_substance_id, x.generic_substance_name
    FROM spellings AS s
    LEFT JOIN substance_crosswalk AS x ON x.register = s.register
        AND x.national_substance_name IS NOT DISTINCT FROM s.national_substance_name
    QUALIFY row_number() OVER (PARTITION BY first_line_id ORDER BY line_no) = 1
)
SELECT matched.* REPLACE (
    coalesce(replace(matched.cas_number, '-', ''), generic_substance_id) AS generic_substance_id,
    coalesce(generic_substance_name, systematic_name) AS generic_substance_name)
FROM matched LEFT JOIN substance_registry USING (cas_number)
QUALIFY row_number() OVER (PARTITION BY first_line_id ORDER BY entry_no) = 1
