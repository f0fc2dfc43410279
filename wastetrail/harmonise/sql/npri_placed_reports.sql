SELECT * FROM npri_reports WHERE national_facility_id IS NOT NULL AND reporting_year IS NOT NULL
