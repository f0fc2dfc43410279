WITH files AS (
    SELECT source_file,
        nullif(regexp_extract(source_file, '^US_(3[abc])_\d{4}\.txt$', 1), '') AS layout,
        try_cast(regexp_extract(source_file, '^US_3[abc]_(\d{4})\.txt$', 1) AS INT) AS file_year,
        count(*) AS report_rows, count(DISTINCT document_id) AS documents
    FROM tri_reports
    GROUP BY source_file
), judged AS (
    SELECT *, coalesce(
        layout IN ('3a', if(file_year <= 2010, '3b', '3c'))
            AND file_year IN (SELECT file_year FROM files WHERE layout = '3a'),
        false) AS used
    FROM files
)
SELECT source_file, layout, file_year, used,
    sum(used::INT) OVER (PARTITION BY file_year) = 2 AS year_complete, report_rows, documents
FROM judged
