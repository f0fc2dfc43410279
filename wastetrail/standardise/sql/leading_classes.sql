-- uses: transfer_class_backfill
SELECT *
FROM transfer_class_backfill
QUALIFY row_number() OVER (PARTITION BY register, national_transfer_class_name ORDER BY line_no) = 1
