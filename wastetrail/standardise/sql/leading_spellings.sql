-- uses: substance_standardise
SELECT *
FROM substance_standardise
QUALIFY row_number() OVER (PARTITION BY register, national_substance_id ORDER BY first_line_id) = 1
