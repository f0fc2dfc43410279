SELECT *
FROM staged_records
WHERE country = 'USA' AND national_transfer_class_name = 'landfill_or_impoundment'
    AND national_sector_code IS NOT NULL
