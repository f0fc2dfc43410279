SELECT * REPLACE (
    first_value(generic_comment IGNORE NULLS) OVER (
        PARTITION BY generic_transfer_class_id ORDER BY line_no
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS generic_comment)
FROM class_crosswalk
WHERE generic_transfer_class_id IS NOT NULL
