SELECT reporting_year, generic_transfer_class_name, ln(transfer_amount_kg) AS value
FROM transfer_facts
WHERE reporting_year IN (1987, 2005, 2019) AND transfer_amount_kg > 0
    AND generic_transfer_class_name IN ('Destruction', 'Recycling')
