-- uses: leading_classes, records_conformed
SELECT line_no, first_record_id, register, national_transfer_class_id, national_transfer_class_name,
    if(national_transfer_class_id IS NULL, NULL,
        dense_rank() OVER (ORDER BY national_transfer_class_id NULLS LAST, register))
        AS national_transfer_class_register_id,
    national_generic_transfer_class_id, generic_transfer_class_id, generic_transfer_class_name,
    hierarchy_name, generic_comment, register_comment
FROM (
    SELECT c.*, min(transfer_record_id) AS first_record_id
    FROM leading_classes AS c
    JOIN records_conformed AS r ON c.register = r.register
        AND c.national_transfer_class_name IS NOT DISTINCT FROM r.national_transfer_class_name
    GROUP BY ALL)
