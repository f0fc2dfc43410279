SELECT *,
    try_cast(regexp_extract(report_period, '\d{4}/(\d{4})', 1) AS INT) AS reporting_year,
    CASE
        WHEN NOT coalesce(starts_with(national_transfer_class_name, 'Off-site'), false)
            THEN 'not_off_site'
        WHEN national_substance_id IN (68, 83, 84) THEN 'excluded_substance'
        WHEN regexp_matches(basis, '[06789]') OR reporting_year IS NULL
            OR national_facility_id IS NULL THEN 'quarantined'
        ELSE 'kept'
    END AS fate,
    row_number() OVER (PARTITION BY record_id) AS delivery_no
FROM npi_transfers
