-- uses: tri_transfers, tri_numbered_reports
WITH RECURSIVE links AS (
    SELECT t.reporting_year AS year, ltrim(t.national_substance_id, '0') AS substance,
        site_id AS site, receiver_site_id AS receiver, sum(kg) AS kg
    FROM tri_transfers AS t JOIN tri_numbered_reports USING (row_no)
    WHERE kg > 0 AND site <> receiver AND year IS NOT NULL AND substance IS NOT NULL
    GROUP BY ALL
), sites AS (
    SELECT year, substance, site, sum(sent) AS sent, sum(got) AS got
    FROM (
        SELECT year, substance, site, kg AS sent, 0 AS got FROM links
        UNION ALL
        SELECT year, substance, receiver, 0, kg FROM links)
    GROUP BY ALL
), arrivals AS (
    SELECT year, substance, links.site AS origin, receiver AS site, 1 AS hop,
        (sent - got)::DOUBLE * (kg / sent) AS mass
    FROM links JOIN sites USING (year, substance, site)
    WHERE sent > got
    UNION ALL
    SELECT year, substance, origin, receiver, hop + 1, sum(mass * (kg / greatest(sent, got)))
    FROM arrivals JOIN links USING (year, substance, site) JOIN sites USING (year, substance, site)
    WHERE hop < 10
    GROUP BY 1, 2, 3, 4, 5
)
SELECT year AS reporting_year, substance AS national_substance_id, origin AS origin_site_id,
    site AS final_site_id, sum(mass * if(hop = 10, 1, (got - sent) / got)) AS traced_kg
FROM arrivals JOIN sites USING (year, substance, site)
WHERE hop = 10 OR got > sent
GROUP BY ALL
