-- uses: tri_current_totals
SELECT * FROM tri_current_totals WHERE national_transfer_class_name = 'landfill_or_impoundment'
