SELECT *
FROM staged_records
WHERE country = 'USA' AND national_sector_code IS NOT NULL AND reporting_year >= 2012
    AND national_transfer_class_name IN (
        'impoundment', 'impoundment_rcra', 'impoundment_other', 'landfill_other', 'landfill_rcra')
