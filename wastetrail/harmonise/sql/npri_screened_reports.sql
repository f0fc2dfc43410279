SELECT *,
    CASE WHEN basis IN ('M', 'M1', 'M2', 'M3') THEN 1 WHEN basis IN ('E', 'E1', 'E2') THEN 2
        WHEN basis = 'C' THEN 3 WHEN basis = 'O' THEN 4 WHEN coalesce(basis, '') = '' THEN 5
    END AS reliability_score,
    CASE units WHEN 'tonnes' THEN 1000.0 WHEN 'kg' THEN 1.0 WHEN 'grams' THEN 0.001 END AS factor,
    CASE
        WHEN source_file = 'disposals' AND coalesce(contains(group_name, 'On-site'), true)
            THEN 'not_off_site'
        WHEN national_substance_id IN ('NA - 22', 'NA - M14') THEN 'excluded_substance'
        WHEN coalesce(contains(units, 'TEQ'), true) THEN 'excluded_units'
        WHEN factor IS NULL OR reliability_score IS NULL OR national_facility_id IS NULL
            OR reporting_year IS NULL OR national_substance_id IS NULL THEN 'quarantined'
        ELSE 'kept'
    END AS fate
FROM npri_reports
