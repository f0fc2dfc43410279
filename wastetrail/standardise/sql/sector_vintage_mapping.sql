-- uses: chained_codes
SELECT classification, code, edition, if(code_2017 = 0, code, code_2017) AS mapped_code,
    CASE WHEN edition = 2017 THEN 'current' WHEN code_2017 = 0 THEN 'dead_end' ELSE 'mapped' END
        AS outcome
FROM chained_codes
WHERE code <> 0
QUALIFY row_number() OVER (
    PARTITION BY classification, code ORDER BY edition <> 2017, edition, line_no NULLS LAST) = 1
