-- uses: substance_standardise
WITH RECURSIVE marks AS (
    SELECT register, national_substance_id,
        unnest([
            'cas ' || nullif(regexp_extract(reported_cas, '^\d+-\d\d-\d$'), ''),
            'cas ' || nullif(regexp_extract(cas_number, '^\d+-\d\d-\d$'), ''),
            'group ' || if(cas_number IS NULL, generic_substance_id, NULL),
            'name ' || nullif(
                lower(regexp_replace(national_substance_name, '^\s+|\s+$', '', 'g')), '')]) AS mark
    FROM substance_standardise
), reached AS (
    SELECT register, national_substance_id, first_line_id FROM substance_standardise
    UNION
    SELECT other.register, other.national_substance_id, first_line_id
    FROM reached JOIN marks USING (register, national_substance_id) JOIN marks AS other USING (mark)
), nodes AS (
    SELECT register, national_substance_id, min(first_line_id) AS cluster_id
    FROM reached
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_nodes,
    count(DISTINCT register) OVER (PARTITION BY cluster_id) AS registers
FROM nodes
