-- Each step passes on only the labels that have just become smaller.
WITH RECURSIVE arcs AS (
    SELECT DISTINCT unnest([r.site_id, receiver_site_id]) AS site_id,
        unnest([receiver_site_id, r.site_id]) AS partner
    FROM tri_reports AS r
    WHERE r.site_id IS NOT NULL AND receiver_site_id IS NOT NULL
), labels (site_id, component_id) USING KEY (site_id) AS (
    SELECT DISTINCT site_id, site_id FROM arcs
    UNION ALL
    SELECT partner, min(changed.component_id)
    FROM labels AS changed
    JOIN arcs ON arcs.site_id = changed.site_id
    JOIN recurring.labels AS held ON held.site_id = partner
    WHERE changed.component_id < held.component_id
    GROUP BY partner
)
SELECT site_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_sites,
    count(*) FILTER (partner <> site_id) AS partners
FROM labels JOIN arcs USING (site_id)
GROUP BY site_id, component_id
