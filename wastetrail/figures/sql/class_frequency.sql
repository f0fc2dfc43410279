SELECT generic_transfer_class_name, count(*) AS records,
    round_even(10000 * count(*) / (SELECT count(*) FROM transfer_facts), 0) / 100 AS "percent"
FROM transfer_facts
WHERE generic_transfer_class_name IS NOT NULL
GROUP BY generic_transfer_class_name
