-- uses: latest_downloads
WITH tags AS (
    SELECT file_id, source, unnest(found) AS tag, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id, source,
            CASE source
                WHEN 'npri_index' THEN regexp_extract_all(decode(content), '(?i)<a\s[^>]*>')
                ELSE regexp_extract_all(
                    regexp_extract(
                        decode(content),
                        '(?is)\sid=["'']dynamic_select_button["''](.*?)(</select>|$)', 1),
                    '(?i)<option\s[^>]*>')
            END AS found
        FROM latest_downloads
        WHERE source IN ('tri_index', 'npri_index'))
), links AS (
    SELECT file_id, source, place,
        regexp_extract(tag, '(?i)\s(value|href)=["'']([^"'']*)', 2) AS url,
        CASE
            WHEN source = 'tri_index' THEN regexp_extract(url, '^https://.*/US_(\d{4})\.zip$', 1)
            WHEN regexp_matches(tag, '\s(?i:title)=["'']Resource [56]["'']')
                THEN regexp_extract(url, '/NPRI_(disposals|transfers)\.csv$', 1)
        END AS target
    FROM tags
)
SELECT file_id, source, target, arg_max(url, place) AS url
FROM links
WHERE target <> ''
GROUP BY ALL
