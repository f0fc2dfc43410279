-- uses: edition_links
WITH RECURSIVE runs AS (
    SELECT classification, edition + 5 AS edition, successor AS code,
        list_resize([0], (l.edition - 1997) // 5, 0) || [l.code, successor] AS codes
    FROM edition_links AS l
    WHERE NOT EXISTS (
        FROM edition_links
        WHERE classification = l.classification AND edition = l.edition - 5 AND successor = l.code)
    UNION ALL
    SELECT classification, edition + 5, successor, codes || [successor]
    FROM runs JOIN edition_links USING (classification, edition, code)
)
SELECT classification, codes[1] AS code_1997, codes[2] AS code_2002,
    coalesce(codes[3], 0) AS code_2007, coalesce(codes[4], 0) AS code_2012,
    coalesce(codes[5], 0) AS code_2017
FROM runs ANTI JOIN edition_links USING (classification, edition, code)
