WITH cells AS (
    UNPIVOT (
        SELECT document_id, units, coalesce(COLUMNS('^potw_'), '')
        FROM tri_reports
        WHERE regexp_extract(source_file, '^US_3c_(\d{4})\.txt$', 1) >= '2018')
    ON COLUMNS('^potw_') INTO NAME name VALUE text
), forms AS (
    SELECT document_id, units, count(*) FILTER (name = 'potw_total') AS report_rows,
        sum(amount) FILTER (name = 'potw_total') AS stated,
        sum(amount) FILTER (name <> 'potw_total') AS detailed
    FROM (
        SELECT *, if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
            text, '0')::DECIMAL(24, 8) AS amount
        FROM cells
        WHERE name NOT LIKE '%basis')
    GROUP BY ALL
)
SELECT document_id, units, report_rows, stated::DOUBLE AS stated_total,
    detailed::DOUBLE AS detail_total, (detailed - stated)::DOUBLE AS difference
FROM forms
WHERE stated <> detailed
