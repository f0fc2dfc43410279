-- uses: sector_vintage_chain, edition_links
SELECT chains.classification, code_2017, line_no,
    unnest([1997, 2002, 2007, 2012, 2017]) AS edition,
    unnest([code_1997, code_2002, code_2007, code_2012, code_2017]) AS code
FROM sector_vintage_chain AS chains
LEFT JOIN edition_links AS l ON l.classification = chains.classification
    AND l.edition = 2012 AND l.code = code_2012 AND l.successor = code_2017
