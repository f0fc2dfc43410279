-- uses: edition_links
WITH RECURSIVE arcs AS (
    SELECT classification, line_no,
        unnest([edition, edition + 5]) AS edition, unnest([code, successor]) AS code,
        unnest([l.edition + 5, l.edition]) AS to_edition, unnest([successor, l.code]) AS to_code
    FROM edition_links AS l
), reached AS (
    SELECT classification, edition, code, line_no FROM arcs
    UNION
    SELECT classification, to_edition, to_code, reached.line_no
    FROM reached JOIN arcs USING (classification, edition, code)
    WHERE reached.line_no < arcs.line_no
), nodes AS (
    SELECT classification, edition, code, min(line_no) AS family_id FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_nodes,
    count(*) FILTER (edition = 2017) OVER (PARTITION BY family_id) AS current_codes
FROM nodes
